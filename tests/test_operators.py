"""Edge cases of the operators on small rows built here (including nulls and repeated keys)."""

import datetime as dt

import pytest

from tillroll.functions.email import is_valid_email
from tillroll.functions.parsing import parse_dmy_date, parse_int
from tillroll.plans import silver


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=str)


def test_parse_day_first_dates_strictly(spark):
    df = spark.createDataFrame([("05-03-2024",), ("31-02-2024",), ("2024-03-05",), ("5-3-2024",)], "t string")
    got = [r[0] for r in df.select(parse_dmy_date("t")).collect()]
    assert got == [dt.date(2024, 3, 5), None, None, None]


def test_parse_int_trims_and_rejects(spark):
    df = spark.createDataFrame([(" 12",), ("000123",), ("ORD-5",), ("3.0",), ("99999999999",), ("7\n",)], "t string")
    assert [r[0] for r in df.select(parse_int("t")).collect()] == [12, 123, None, None, None, None]


def test_email_format(spark):
    # Addresses below are made up for the test.
    emails = ["a.b+c@example.com", "a@example", "a b@example.com", "", None, "A@EXAMPLE.COM\n", "a@example.com\r\n"]
    df = spark.createDataFrame([(e,) for e in emails], "e string")
    assert [r[0] for r in df.select(is_valid_email("e")).collect()] == [True, False, False, False, False, True, False]


def test_replace_refuses_null_key_and_keeps_table(spark, workspace):
    from tillroll.operators.tables import spec

    table = spec("silver", "t", "k int NOT NULL, v string")
    workspace.replace(table, spark.createDataFrame([(1, "a")], "k int, v string"))
    with pytest.raises(Exception, match="NOT NULL"):
        workspace.replace(table, spark.createDataFrame([(None, "b")], "k int, v string"))
    assert rows(workspace.read(table)) == [(1, "a")]


def test_latest_orders_prefers_dated_row(spark):
    df = spark.createDataFrame(
        [("f", 1, "7", None, "p", "c", "1.00", "1", "1.00", None),
         ("f", 2, "7", "2024-01-01", "p", "c", "1.00", "1", "1.00", None)],
        "source_file string, line_no int, OrderId string, Date string, Product string, Category string, "
        "Price string, Quantity string, Revenue string, Channel string")
    got = silver.latest_orders(df).select("order_id", "order_date").collect()
    assert [tuple(r) for r in got] == [(7, dt.date(2024, 1, 1))]


def test_customer_text_rank_against_calendar_rank(spark):
    body = ('[{"CustomerID": 1, "CustomerName": "A", "CreatedDate": "31-01-2024"},'
            ' {"CustomerID": "1", "CustomerName": "B", "CreatedDate": "01-02-2024"}]')
    files = spark.createDataFrame([("f.json", dt.datetime(2024, 3, 1), body)], "file_name string, landed_at timestamp, body string")
    text = silver.latest_customers(files).select("created_date").first()[0]
    cal = silver.latest_customers(files, chronological=True).select("created_date").first()[0]
    assert (text, cal) == (dt.date(2024, 1, 31), dt.date(2024, 2, 1))


def test_unreadable_body_gives_no_records(spark):
    from tillroll.sources.customer_json import customer_records, readable_array

    files = spark.createDataFrame([("a", '[{"CustomerID": 1},'), ("b", '[{"CustomerID": 2}]')], "file_name string, body string")
    assert [r[0] for r in customer_records(files).select("customer_id").collect()] == [2]
    assert [r[0] for r in files.where(~readable_array("body")).select("file_name").collect()] == ["a"]
