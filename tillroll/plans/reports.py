"""Per-day sales reports and ledger totals over the posted sale ledger.

Every figure is an aggregate with map-side partial aggregation.  Distinct counts are exact and
aggregate first on (group, value) pairs, so a bulk customer with a large share of all lines is
spread over many tasks instead of landing on one.  Money stays decimal end to end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import cents, utc_date
from tillroll.functions.stamps import run_date
from tillroll.operators.quality import expectation_counts
from tillroll.operators.tables import Workspace, spec
from tillroll.plans import silver
from tillroll.plans.silver import record_rule_counts
from tillroll.sources.tables import ORDER_FILES, SALE_LEDGER, read_table

DAILY_REPORT = spec(
    "gold_mv", "daily_sales_report_by_day",
    "report_date date, total_daily_sales decimal(28,2), unique_customers_count bigint, "
    "total_transactions bigint",
    "Sales per day from the ledger; days with a negative or null total are left out",
)
DAILY_REPORT_SQL_TABLE = spec(
    "gold_mv", "daily_sales_report_sql",
    "sale_date date, total_sales decimal(28,2), total_transactions bigint, "
    "unique_customers_per_day bigint, report_date date",
    "Sales, distinct transactions and customers per day, stamped with the run date",
)

# The daily report's two named rules.
REPORT_RULES = {
    "valid_total_sales": "total_daily_sales IS NOT NULL AND total_daily_sales >= 0",
    "valid_transactions": "total_transactions > 0",
}

# Per-day report in SQL: distinct transactions and customers, stamped with the run date.
DAILY_REPORT_SQL = """
SELECT sale_date,
       SUM(amount) AS total_sales,
       COUNT(DISTINCT transaction_id) AS total_transactions,
       COUNT(DISTINCT customer_id) AS unique_customers_per_day,
       {report_date} AS report_date
FROM {ledger}
GROUP BY sale_date
"""


def daily_figures(ledger: DataFrame) -> DataFrame:
    """Per sale day: exact total, distinct customers, and lines with a transaction id."""
    return ledger.groupBy("sale_date").agg(
        F.sum("amount").alias("total_daily_sales"),
        F.count_distinct("customer_id").alias("unique_customers_count"),
        F.count("transaction_id").alias("total_transactions"),
    ).withColumnRenamed("sale_date", "report_date")


def daily_report(ledger: DataFrame) -> DataFrame:
    """Days whose total is not null and at least 0."""
    figures = daily_figures(ledger)
    return figures.where(F.col("total_daily_sales") >= 0)


def dropped_days(ledger: DataFrame) -> DataFrame:
    """Days the daily report leaves out: total null or negative."""
    figures = daily_figures(ledger)
    return figures.where(F.col("total_daily_sales").isNull() | (F.col("total_daily_sales") < 0))


def daily_report_sql(spark: SparkSession, ledger: DataFrame, on: dt.date | None = None) -> DataFrame:
    """The SQL form of the per-day report; every day kept."""
    stamp = "CURRENT_DATE()" if on is None else f"DATE'{on.isoformat()}'"
    return spark.sql(DAILY_REPORT_SQL.replace("{report_date}", stamp), ledger=ledger)


def approx_daily(ledger: DataFrame, precision: int = 14) -> DataFrame:
    """Per day: exact total, sketch estimates of distinct transactions and customers.

    A sketch of `precision` 14 has a standard error of 0.8% and counts a few thousand values almost
    exactly, so small days are as good as large ones.
    """
    def estimate(column: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)), F.lit(0))

    return ledger.groupBy("sale_date").agg(
        F.sum("amount").alias("total_sales"),
        estimate("transaction_id").alias("approx_transactions"),
        estimate("customer_id").alias("approx_customers"),
    )


def total_revisions(ledger: DataFrame) -> DataFrame:
    """Per sale day and UTC day of posting: lines, their amount, and the day's total as known by then."""
    posted = ledger.groupBy("sale_date", utc_date("posted_at").alias("posted_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("change")
    )
    so_far = Window.partitionBy("sale_date").orderBy("posted_date")
    return posted.withColumn("total_sales", F.sum("change").over(so_far).cast("decimal(28,2)"))


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Per customer: total amount (refunds reduce it), transactions, lines, first/last sale day."""
    return ledger.groupBy("customer_id").agg(
        F.sum("amount").alias("total_amount"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count(F.lit(1)).alias("lines"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )


def revenue_by_order_date(latest_orders: DataFrame) -> DataFrame:
    """Per order day (null day included): orders, revenue (cents, exact) and units."""
    return latest_orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(cents("revenue")).cast("double").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


# ---------------------------------------------------------------------------- jobs

def refresh_daily_report(ws: Workspace, ledger: DataFrame, files: int | None = None) -> DataFrame:
    """Store the daily report laid out by report_date and log its rule counts (rows are kept).

    The counts are taken from the stored rows: laying rows out by date samples them in a job of its
    own, so an observation on the way would count them twice.
    """
    stored = ws.replace(DAILY_REPORT, daily_report(ledger), cluster_by="report_date", files=files)
    counts = expectation_counts(stored, REPORT_RULES).collect()
    record_rule_counts(ws, "gold_daily_report", [(r.rule, r.passed, r.failed) for r in counts])
    return stored


def gold_daily_report(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """Per sale day: ledger total, distinct customers, transaction lines; non-negative days only."""
    ws = ws or Workspace.from_session(spark, run="daily_report")
    return refresh_daily_report(ws, read_table(spark, tables, SALE_LEDGER))


def gold_daily_report_sql(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """Per sale day in SQL: total, distinct transactions and customers, run date; all days."""
    ws = ws or Workspace.from_session(spark, run="daily_report_sql")
    return ws.replace(DAILY_REPORT_SQL_TABLE, daily_report_sql(spark, read_table(spark, tables, SALE_LEDGER)))


REPORT_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def read_report_range(ws: Workspace, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of the stored daily report with report_date in [start, end]; the filter reaches the
    Parquet scan, whose min/max statistics skip files laid out outside the range."""
    return ws.read(DAILY_REPORT).where(F.col("report_date").between(F.lit(start), F.lit(end)))


def daily_report_range(spark: SparkSession, tables: str, ws: Workspace | None = None,
                       start: dt.date = REPORT_RANGE[0], end: dt.date = REPORT_RANGE[1]) -> DataFrame:
    """One month of the stored daily report."""
    ws = ws or Workspace.from_session(spark, run="daily_report_range")
    refresh_daily_report(ws, read_table(spark, tables, SALE_LEDGER))
    return read_report_range(ws, start, end)


def daily_report_expectations(spark: SparkSession, tables: str) -> DataFrame:
    """How many report rows pass and fail each of the report's two rules."""
    return expectation_counts(daily_report(read_table(spark, tables, SALE_LEDGER)), REPORT_RULES)


def dropped_report_days(spark: SparkSession, tables: str) -> DataFrame:
    """Sale days the daily report leaves out, with their figures."""
    return dropped_days(read_table(spark, tables, SALE_LEDGER))


def approx_daily_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per sale day: exact total, approximate distinct transactions and customers."""
    return approx_daily(read_table(spark, tables, SALE_LEDGER))


def customer_ledger_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Ledger totals per customer."""
    return ledger_totals(read_table(spark, tables, SALE_LEDGER))


def daily_revenue_by_order_date(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and order count per order day from the latest orders."""
    return revenue_by_order_date(silver.latest_orders(read_table(spark, tables, ORDER_FILES)))


def daily_report_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """How late postings changed each day's sales total after it was first reported."""
    return total_revisions(read_table(spark, tables, SALE_LEDGER))
