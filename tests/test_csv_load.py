"""Batch loads of CSV extracts: what is taken in, what is refused, and what stays readable."""

import datetime as dt
import tempfile

import pytest

from tillroll.plans import csv_load
from tests.test_operators import rows

ORDERS = "OrderId,Date,Product,Category,Price,Quantity,Revenue\n"


def extract(text):
    path = f"{tempfile.mkdtemp(prefix='run-')}/extract.csv"
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_fields_fit_their_types_or_are_null_and_keep_their_text(spark, workspace):
    table = csv_load.load_extract(workspace, "orders", extract(
        ORDERS + ' +7 ,2024-02-29,"a\r\n""b"" , c", x ,19.99,3,"1,5"\n8,2024-02-30,,"",1e3,3.0,\n99999999999,05/03/2024,é,é,$1,-1,+2.50\n'))
    assert rows(table.drop("run_date_time")) == sorted([
        (7, dt.date(2024, 2, 29), 'a\r\n"b" , c', " x ", pytest.approx(19.99), 3, None),
        (8, None, None, None, None, None, None), (None, None, "é", "é", None, -1, 2.5)], key=str)


def test_later_rows_replace_whole_rows_and_rows_without_id_are_added(spark, workspace):
    head = "TransactionID,Country,PaymentMethod,TransactionDate\n"
    first = csv_load.load_extract(workspace, "transactions", extract(head + "1,Peru,Cash,01-02-2024\n2,Chad,Cash,x\n,Mali,,\n,Mali,,\n"))
    assert first.count() == 4
    second = csv_load.load_extract(workspace, "transactions", extract(head + "2,,Wallet,\nT3,Mali,,\n4,Cuba,,\n"))
    assert rows(second.drop("run_date_time")) == sorted([
        (1, "Peru", "Cash", "01-02-2024"), (2, None, "Wallet", None), (4, "Cuba", None, None), *[(None, "Mali", None, None)] * 3], key=str)


def test_refused_and_failed_loads_leave_all_tables_readable(spark, workspace):
    good = {
        "orders": ORDERS + "1,2024-01-01,a,b,1,1,1\n",
        "customers": "CustomerID,CustomerName,Age,Gender,Education,Purchased\n1,Ann,30,F,BSc,Yes\n",
        "transactions": "TransactionID,Country,PaymentMethod,TransactionDate\n1,Peru,Cash,01-02-2024\n",
    }
    loaded = csv_load.load_extracts(workspace, {d: extract(t) for d, t in good.items()})
    assert {r.dataset for r in loaded.collect()} == set(good)
    before = {d: rows(workspace.read(csv_load.extract_table(d))) for d in good}
    twice = extract(ORDERS + "1,2024-01-02,b,b,1,1,1\n1,2024-01-03,c,b,1,1,1\n")
    with pytest.raises(Exception, match="several source rows match"):
        csv_load.load_extract(workspace, "orders", twice)
    with pytest.raises(Exception, match="(?i)header"):
        csv_load.load_extract(workspace, "orders", extract("OrderId,Product,Date,Category,Price,Quantity,Revenue\n1,a,2024-01-01,b,1,1,1\n"))
    assert {d: rows(workspace.read(csv_load.extract_table(d))) for d in good} == before
