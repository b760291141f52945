"""When each purchase became complete: its order, customer and transaction files land in any order.

A purchase enters the gold summary once all three are there.  Each micro-batch logs the earliest landing of
every id it saw; the earliest logged one counts, so replayed, late and re-sent files change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_int
from tillroll.operators.tables import Workspace
from tillroll.sources.customer_json import customer_records
from tillroll.sources.tables import CUSTOMER_FILES, ORDER_FILES, TRANSACTION_FILES
from tillroll.streaming.state import StateLog, first_per_key, run_stream, source_stream

PARTS = ("order", "customer", "transaction")


def landings(orders: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """(part, purchase_id, landed_at) of every landed record whose id is a number; works on streams too."""
    def of(part: str, rows: DataFrame, purchase: Column) -> DataFrame:
        return rows.select(F.lit(part).alias("part"), purchase.alias("purchase_id"), "landed_at")

    parts = [of("order", orders, parse_int("OrderId")), of("customer", customer_records(customers), F.col("customer_id")),
             of("transaction", transactions, parse_int("TransactionID"))]
    return reduce(DataFrame.unionByName, parts).where("purchase_id IS NOT NULL")


def track_completion(ws: Workspace, found: DataFrame, checkpoint: str) -> DataFrame:
    """Drain a stream of `landings` into the view `purchase_completion`, which follows every micro-batch.

    One row a purchase: when its order, customer and transaction first landed, and the latest of
    these as complete_at, null while one is missing.
    """
    log = StateLog(ws, "silver_stream", "purchase_landings", "part string, purchase_id int, landed_at timestamp",
                   first_per_key("part, purchase_id", "landed_at"))
    view, landed = ws.name("purchase_completion", "silver_stream"), [f"{part}_landed_at" for part in PARTS]
    firsts = ", ".join(f"min(landed_at) FILTER (WHERE part = '{part}') AS {column}" for part, column in zip(PARTS, landed))
    all_there = " AND ".join(f"{column} IS NOT NULL" for column in landed)
    ws.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT *, CASE WHEN {all_there} THEN greatest({', '.join(landed)}) END AS complete_at "
                 f"FROM (SELECT purchase_id, {firsts} FROM {log.name} GROUP BY purchase_id)")

    def process(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.groupBy("part", "purchase_id").agg(F.min("landed_at").alias("landed_at")), batch_id)

    run_stream(found, checkpoint, process, log)
    return ws.spark.table(view)


def purchase_completion_stream(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """When each purchase became complete, from the three landing tables read as one stream."""
    ws = ws or Workspace.from_session(spark, run="purchase_completion")
    streams = [source_stream(spark, tables, name) for name in (ORDER_FILES, CUSTOMER_FILES, TRANSACTION_FILES)]
    return track_completion(ws, landings(*streams), ws.path("_streams", "purchase_completion"))
