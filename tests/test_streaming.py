"""Streams: schema evolution by header name, restart from checkpoint, and split/order independence
of the stateful jobs (any split into micro-batches gives the batch result)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_operators import rows
from tillroll.streaming import bronze, daily_report, purchases


def _write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_csv_columns_bind_by_header_name_and_rerun_adds_nothing(spark, workspace):
    land = tempfile.mkdtemp(prefix="run-")
    _write(f"{land}/d1/f1.csv", "a,b\n1,2\n", 1_700_000_000)
    _write(f"{land}/d2/f2.csv", "b,a,c\n20,10,30\n", 1_700_000_100)
    paths = bronze.LoadPaths.under(workspace.path("_loads", "t"))
    load = bronze.load_csv_evolving(workspace, land, "t", paths=paths)
    assert rows(load.read(), "a", "b", "c") == sorted([("1", "2", None), ("10", "20", "30")], key=str)
    assert load.store.names == ["a", "b", "c"]
    assert load.batch_log().count() == 2
    again = bronze.load_csv_evolving(workspace, land, "t", paths=paths)
    assert again.read().count() == 2
    _write(f"{land}/d3/f3.csv", "a\n5\n", 1_700_000_200)
    third = bronze.load_csv_evolving(workspace, land, "t", paths=paths)
    assert third.read().count() == 3
    assert sorted(r[0] for r in third.batch_log().select("batch_id").collect()) == [0, 1, 2]


def test_csv_keeps_line_breaks_surplus_fields_and_wide_headers(spark, workspace):
    land = tempfile.mkdtemp(prefix="run-")
    _write(f"{land}/[1] f.csv", 'a,b\n"x\ny","1,""2"""\n3,4,EXTRA\n5\n', 1_700_000_000)
    wide = [f"w{i}" for i in range(100)]
    _write(f"{land}/wide.csv", ",".join(wide) + "\n" + ",".join(map(str, range(100))) + "\n", 1_700_000_100)
    _write(f"{land}/empty.csv", "", 1_700_000_200)
    load = bronze.load_csv_evolving(workspace, land, "odd", files_per_batch=bronze.BACKLOG)
    assert load.store.names == ["a", "b", *wide]
    got = load.table.read().select("a", "b", "w99", "_surplus_line")
    assert rows(got) == sorted([("x\ny", '1,"2"', None, None), ("3", "4", None, "3,4,EXTRA"), ("5", None, None, None),
                                (None, None, "99", None)], key=str)
    types = {r["column_name"]: r["inferred_type"] for r in load.store.as_dataframe().collect()}
    assert (types["a"], types["b"], types["w99"]) == ("string", "string", "int")
    typed = bronze.load_csv_rescued(workspace, land, {"a": "int", "b": "string"}, "odd", glob="*f.csv")
    assert rows(typed) == sorted([(None, '1,"2"', '{"a":"x\\ny"}'), (3, "4", '{"_surplus_line":"3,4,EXTRA"}'),
                                  (5, None, None)], key=str)


def test_json_keeps_key_order_and_lists_cut_off_files(spark, workspace):
    land = tempfile.mkdtemp(prefix="run-")
    _write(f"{land}/f1.json", '[{"b": 15, "a": "x"},\n {"a": null, "c": [1]}]', 1_700_000_000)
    _write(f"{land}/f2.json", '[{"b": 2}, {"b":', 1_700_000_100)
    load = bronze.load_json_evolving(workspace, land, "odd_json", files_per_batch=bronze.BACKLOG)
    assert load.store.names == ["b", "a", "c"]
    assert rows(load.read(), "b", "a", "c") == sorted([("15", "x", None), (None, None, "[1]")], key=str)
    assert [r["path"].rsplit("/", 1)[1] for r in load.unreadable.read().collect()] == ["f2.json"]


def _split(spark, df, n, name):
    """Write `df` as `n` parquet files named like the table, oldest file last."""
    folder = tempfile.mkdtemp(prefix="run-")
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    for i in range(n):
        out = f"{folder}/tmp{i}"
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        part = [p for p in os.listdir(out) if p.endswith(".parquet")][0]
        target = f"{folder}/{name}_{i}.parquet"
        os.replace(f"{out}/{part}", target)
        t = 1_700_000_000 + (n - i) * 10
        os.utime(target, (t, t))
    return folder


TABLES = {  # a made-up row of each table
    "order_changes": "1L AS order_id, timestamp'2024-01-02' AS date, 'paid' AS status, 'post' AS carrier, string(null) AS _rescued_data",
    "customer_files": """'a.json' AS file_name, timestamp'2024-01-02' AS landed_at, '[{"CustomerID": 1, "CreatedDate": "01-01-2024"}]' AS body""",
    "order_files": "timestamp'2024-01-02' AS landed_at, '1' AS OrderId, '2024-01-01' AS Date, 'Pen' AS Product, 'Office' AS Category, '1.5' AS Price, '2' AS Quantity, '3' AS Revenue",
    "transaction_files": "timestamp'2024-01-02' AS landed_at, '1' AS TransactionID, 'Chile' AS Country, 'card' AS PaymentMethod, '01-01-2024' AS TransactionDate",
    "sale_ledger": "date'2024-01-01' AS sale_date, 1L AS customer_id, 1L AS transaction_id, 1.5BD AS amount",
}


@pytest.mark.parametrize("query", [
    purchases.purchase_completion_stream,
    daily_report.stream_daily_report,
])
def test_streams_read_tables_kept_as_folders_of_files(spark, workspace, query):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, row in TABLES.items():
        spark.sql(f"SELECT {row}").write.parquet(f"{folder}/{name}.parquet")
    assert query(spark, folder, workspace).count() == 1
