"""The per-day sales report maintained continuously from the sale ledger.

A micro-batch adds to a log, per sale day, the sum of its amounts and the transaction and customer ids in it.
The days it touches are reported anew from all they have in the log; a late posting changes only its own
day.  A replayed batch overwrites what it added, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.tables import Workspace
from tillroll.sources.tables import SALE_LEDGER
from tillroll.streaming.state import StateLog, newest_per_key, run_stream, source_stream

STATE_COLUMNS = "sale_date date, kind string, value bigint, amount decimal(28,2), amounts bigint"
REPORT_COLUMNS = "sale_date date, total_sales decimal(28,2), total_transactions bigint, unique_customers_per_day bigint"


def batch_state(ledger: DataFrame) -> DataFrame:
    """Per day: the sum and number of amounts, and each transaction and customer id once; in one pass."""
    def part(kind: str, value, amount):
        return F.struct(F.lit(kind).alias("kind"), value.cast("bigint").alias("value"), amount.cast("decimal(18,2)").alias("amount"))

    parts = F.array(part("sum", F.lit(None), F.col("amount")), part("transaction", F.col("transaction_id"), F.lit(None)),
                    part("customer", F.col("customer_id"), F.lit(None)))
    return ledger.select("sale_date", F.inline(parts)).groupBy("sale_date", "kind", "value").agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount"), F.count("amount").alias("amounts"))


def report_from_state(state: DataFrame) -> DataFrame:
    """Per day: exact total (null if no amount), distinct transactions and customers."""
    return state.groupBy("sale_date").agg(
        F.when(F.sum("amounts") > 0, F.sum("amount")).cast("decimal(28,2)").alias("total_sales"),
        F.count_distinct(F.when(F.col("kind") == "transaction", F.col("value"))).alias("total_transactions"),
        F.count_distinct(F.when(F.col("kind") == "customer", F.col("value"))).alias("unique_customers_per_day"),
    )


def stream_daily_sales(ws: Workspace, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Maintain the per-day report from a stream of ledger lines; returns the report table."""
    state = StateLog(ws, "gold_stream", "daily_state", STATE_COLUMNS, "1")  # all rows count
    report = StateLog(ws, "gold_stream", "daily_report", REPORT_COLUMNS, newest_per_key("sale_date"))

    def process(batch: DataFrame, batch_id: int) -> None:
        days = state.append(batch_state(batch), batch_id).select("sale_date").distinct()
        report.append(report_from_state(state.read().join(days, "sale_date", "left_semi")), batch_id)

    run_stream(stream.select("sale_date", "customer_id", "transaction_id", "amount"), checkpoint, process, state, report)
    return report.read()


def stream_daily_report(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """Per-day sales report maintained as ledger lines arrive."""
    ws = ws or Workspace.from_session(spark, run="stream_daily_report")
    return stream_daily_sales(ws, source_stream(spark, tables, SALE_LEDGER), ws.path("_streams", "daily"))
