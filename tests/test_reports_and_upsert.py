import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import reports, silver
from tillroll.sources.tables import read_table

UTC = dt.timezone.utc


def test_estimates_stay_close_on_every_day(spark, sf001):
    ledger = read_table(spark, sf001, "sale_ledger")
    exact = ledger.groupBy("sale_date").agg(F.count_distinct("transaction_id").alias("t"), F.count_distinct("customer_id").alias("c"))
    for r in reports.approx_daily(ledger).join(exact, "sale_date").collect():
        assert abs(r.approx_transactions - r.t) <= 0.05 * r.t
        assert abs(r.approx_customers - r.c) <= 0.05 * r.c


def test_a_day_without_transaction_ids_counts_none(spark):
    ledger = spark.createDataFrame([(dt.date(2024, 1, 1), 1, None, Decimal("2.00"))], "sale_date date, customer_id long, transaction_id long, amount decimal(18,2)")
    row = reports.approx_daily(ledger).first()
    assert (row.approx_transactions, row.approx_customers) == (0, 1)


def test_logged_rule_counts_equal_the_report(spark, workspace, sf0001):
    stored = reports.refresh_daily_report(workspace, read_table(spark, sf0001, "sale_ledger"))
    log = spark.table(f"`{workspace.database('quality')}`.`rule_log`").where("dataset = 'gold_daily_report'").collect()
    assert log and all(r.passed + r.failed == stored.count() for r in log)


def order_lines(spark, rows):
    schema = "source_file string, line_no int, landed_at timestamp, OrderId string, Date string, Product string, Category string, Price string, Quantity string, Revenue string, Channel string"
    return spark.createDataFrame([("f", i, dt.datetime(2024, 1, 1, tzinfo=UTC), *r, None) for i, r in enumerate(rows)], schema)


def test_upsert_replaces_whole_rows_and_keeps_others(spark, workspace):
    first = order_lines(spark, [("1", "2024-05-01", "a", "x", "1.00", "1", "1.00"), ("2", "2024-05-01", "b", "x", "2.00", "1", "2.00")])
    silver.upsert_orders(workspace, first)
    later = order_lines(spark, [("2", "2024-04-01", "c", None, None, "3", "6.00"), ("3", "2024-05-02", "d", "x", "1.00", "1", "1.00")])
    rows = {r.order_id: r for r in silver.upsert_orders(workspace, later).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["product"] == "a"
    # An older date and nulls of the later file still replace.
    assert (rows[2]["product"], rows[2].category, rows[2].price, rows[2].order_date) == ("c", None, None, dt.date(2024, 4, 1))


def test_a_failed_upsert_leaves_the_table_readable(spark, workspace):
    silver.upsert_orders(workspace, order_lines(spark, [("7", "2024-05-01", "a", "x", "1.00", "1", "1.00")]))
    broken = order_lines(spark, [("8", "2024-05-01", "a", "x", "1.00", "1", "1.00")]).withColumn("Product", F.raise_error(F.lit("cut off")).cast("string"))
    with pytest.raises(Exception, match="cut off"):
        silver.upsert_orders(workspace, broken)
    assert 7 in [r.order_id for r in workspace.read(silver.SILVER_ORDERS).collect()]
