"""Silver and gold tables from a few landed rows, against rows worked out by hand."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.test_operators import rows
from tillroll.plans import  reports, silver, validation
from tillroll.sources.customer_json import customer_records
from tillroll.streaming import purchases

UTC = dt.timezone.utc
LANDED = dt.datetime(2024, 8, 1, tzinfo=UTC)


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def orders(spark):
    lines = [
        ("123", "2024-01-01", "Lamp", "Home", "10.10", "1", "10.10"), ("123", "2024-01-03", "Desk", "Home", "20.20", "2", "40.40"),
        ("123", "2024-01-03", "Desk", "Home", "20.20", "2", "40.40"), ("0007", "2024-01-02", "LAMP ", None, "N/A", "two", "5.05"),
        ("8", None, "Pen", "Office", "1.00", "3.0", None), ("8", "2024-02-30", "Ink", "Office", "1.00", "3", "3.00"), (None, "2024-01-01", "Cup", None, "1", "1", "1"),
    ]
    schema = "source_file string, line_no int, landed_at timestamp, OrderId string, Date string, Product string, Category string, Price string, Quantity string, Revenue string"
    return spark.createDataFrame([("f", i, LANDED, *line) for i, line in enumerate(lines)], schema)


@pytest.fixture(scope="module")
def customers(spark):
    def person(i, name, age, created):
        return {"CustomerID": i, "CustomerName": name, "Age": age, "Gender": "F", "Education": "BSc", "Purchased": "Yes", "CreatedDate": created}

    # Made-up customers; as text the day 31-01 comes after 01-02.
    people = [person(123, "Zoe", 30, "31-01-2024"), person(123, "Zoe B", 31, "01-02-2024"), person("7", None, "40", "31-02-2024"), person(None, "Kim", 5, None), person(9, "Ann", 50, "05-05-2024")]
    return spark.createDataFrame([("c.json", LANDED, json.dumps(people)), ("cut.json", LANDED, '[{"CustomerID": 8')], "file_name string, landed_at timestamp, body string")


@pytest.fixture(scope="module")
def transactions(spark):
    lines = [("123", "Peru", "Cash", "01-02-2024"), ("000123", "Peru", "Card", "02-02-2024"), ("7", "Chad", None, "03-02-2024"),
             ("7", "Chad", "Card", "31-01-2024"), ("T9", "Mali", "Cash", "01-01-2024"), (None, "Mali", "Cash", "01-01-2024"), ("10", "Mali", "Cash", "1-1-2024")]
    schema = "source_file string, line_no int, landed_at timestamp, TransactionID string, Country string, PaymentMethod string, TransactionDate string"
    return spark.createDataFrame([("f", i, LANDED, *line) for i, line in enumerate(lines)], schema)


def by_value(*expected):
    return sorted(expected, key=str)


def test_latest_transactions_are_ranked_by_their_date_text(transactions):
    assert rows(silver.latest_transactions(transactions).drop("run_date_time")) == by_value(
        ("123", "Peru", "Cash", day("2024-02-01")), ("000123", "Peru", "Card", day("2024-02-02")), ("7", "Chad", "Card", day("2024-01-31")),
        ("T9", "Mali", "Cash", day("2024-01-01")), ("10", "Mali", "Cash", None))


def test_views_keep_one_row_for_each_id_and_date(orders, customers, transactions):
    found = silver.orders_view(silver.view_orders(orders))
    assert found.select("surrogate_key").distinct().count() == found.count() == 3
    assert rows(found.drop("run_date_time", "surrogate_key")) == by_value(
        (123, day("2024-01-01"), "Lamp", "Home", 10.1, 1, 10.1), (123, day("2024-01-03"), "Desk", "Home", 20.2, 2, 40.4), (7, day("2024-01-02"), "LAMP ", None, None, None, 5.05))
    assert rows(silver.transactions_view(silver.view_transactions(transactions)).drop("run_date_time", "surrogate_key")) == by_value(
        (123, "Peru", "Cash", day("2024-02-01")), (123, "Peru", "Card", day("2024-02-02")), (7, "Chad", None, day("2024-02-03")), (7, "Chad", "Card", day("2024-01-31")))
    assert rows(silver.customers_view(customer_records(customers)), "customer_id", "customer_name", "age", "created_date") == by_value(
        (123, "Zoe", 30, day("2024-01-31")), (123, "Zoe B", 31, day("2024-02-01")), (7, None, None, None), (None, "Kim", 5, None), (9, "Ann", 50, day("2024-05-05")))
    counts = {(r.dataset, r.rule): (r.passed, r.failed) for r in silver.view_rule_counts(orders, transactions).collect()}
    assert counts == {
        ("silver_orders_view", "valid_order_id"): (4, 1), ("silver_orders_view", "valid_order_date"): (4, 1),
        ("silver_transactions_view", "valid_transaction_id"): (5, 1), ("silver_transactions_view", "valid_transaction_date"): (5, 1)}


@pytest.fixture(scope="module")
def ledger(spark):
    lines = [(day("2024-03-01"), 123, 123, "10.00"), (day("2024-03-01"), 123, 123, "10.00"), (day("2024-03-01"), 5, None, "1.00"), (day("2024-03-01"), 9, 7, None), (day("2024-03-02"), 123, 7, "-3.00")]
    return spark.createDataFrame([(d, c, t, a and Decimal(a)) for d, c, t, a in lines], "sale_date date, customer_id long, transaction_id long, amount decimal(18,2)")


def test_sql_report_keeps_every_day_and_stamps_its_date(spark, ledger):
    found = reports.daily_report_sql(spark, ledger, on=day("2024-04-01"))
    assert {tuple(r) for r in found.select("report_date", F.col("total_sales").cast("string")).collect()} == {(day("2024-04-01"), "21.00"), (day("2024-04-01"), "-3.00")}


def test_postings_belong_to_their_utc_day(spark):
    posted = [(day("2024-03-01"), Decimal("1.00"), dt.datetime(2024, 3, 2, 1, tzinfo=UTC))]
    ledger = spark.createDataFrame(posted, "sale_date date, amount decimal(18,2), posted_at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert reports.total_revisions(ledger).first().posted_date == day("2024-03-02")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_write_with_missing_ids_is_refused(spark, workspace, orders):
    validation.validated_orders_write(workspace, orders.where("OrderId = '123'"))
    with pytest.raises(Exception, match="NOT NULL violated"):
        validation.validated_orders_write(workspace, orders)
    assert {r.order_id for r in workspace.read(silver.SILVER_ORDERS).collect()} == {123}
    found = {r.column_name: (r.cast_failures, r.null_violations) for r in validation.write_violations(orders).collect()}
    assert found == {"order_id": (0, 1), "order_date": (1, 0), "product": (0, 0), "category": (0, 0), "price": (1, 0), "quantity": (2, 0), "revenue": (0, 0)}


def test_a_month_lies_in_few_files_of_the_stored_report(spark, workspace):
    ledger = spark.range(1460).select(F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") * 7 % 1460).cast("int")).alias("sale_date"), F.col("id").alias("customer_id"),
                                      F.col("id").alias("transaction_id"), F.lit(1).cast("decimal(18,2)").alias("amount"), F.current_timestamp().alias("posted_at"))
    stored = reports.refresh_daily_report(workspace, ledger, files=12)
    ranges = stored.groupBy(F.col("_metadata.file_path")).agg(F.min("report_date").alias("low"), F.max("report_date").alias("high"))
    assert ranges.count() == 12 and ranges.where("low <= '2023-03-31' and high >= '2023-03-01'").count() <= 2
    assert reports.read_report_range(workspace, day("2023-03-01"), day("2023-03-31")).count() == 31


def test_a_purchase_is_complete_when_its_last_part_lands(spark, workspace, orders, customers, transactions):
    later = [LANDED + dt.timedelta(days=n) for n in range(4)]
    folder, checkpoint = workspace.path("landed"), workspace.path("_streams", "completion")
    first = purchases.landings(orders.withColumn("landed_at", F.lit(later[1])), customers.withColumn("landed_at", F.lit(later[2])), transactions.limit(0))
    second = purchases.landings(orders.withColumn("landed_at", F.lit(later[0])), customers.limit(0), transactions.withColumn("landed_at", F.lit(later[3])))
    for found in (first, second):
        found.coalesce(1).write.mode("append").parquet(folder)
        state = purchases.track_completion(workspace, spark.readStream.schema(found.schema).parquet(folder), checkpoint)
    seen = [(r.purchase_id, *[t and t.astimezone(UTC) for t in r[1:]]) for r in state.collect()]
    assert by_value(*seen) == by_value(
        (123, later[0], later[2], later[3], later[3]), (7, later[0], later[2], later[3], later[3]), (8, later[0], None, None, None),
        (9, None, later[2], None, None), (10, None, None, later[3], None))
