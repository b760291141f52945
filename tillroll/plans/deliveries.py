"""How long shipped orders take to arrive, from the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import utc_date
from tillroll.sources.tables import ORDER_CHANGES, read_table

MICROS_PER_HOUR = 3_600_000_000


def delivery_times(changes: DataFrame) -> DataFrame:
    """Per month of shipping and carrier: orders shipped and delivered, and the median and 95th percentile in hours.

    An order is shipped at its first `shipped` change and delivered at its first `delivered` change after
    that; the carrier is the one of the shipping change.  A percentile is the smallest time that this share
    of the deliveries doesn't exceed, found by running totals over equal times, so no group is held in memory.
    """
    steps = changes.select("order_id", "date", "carrier", F.lower("status").alias("status"))
    shipped = steps.where("status = 'shipped'").groupBy("order_id").agg(F.min("date").alias("shipped_at"), F.min_by("carrier", "date").alias("carrier"))
    arrivals = steps.where("status = 'delivered'").join(shipped.select("order_id", "shipped_at"), "order_id").where("date > shipped_at")
    orders = shipped.join(arrivals.groupBy("order_id").agg(F.min("date").alias("delivered_at")), "order_id", "left")

    took = F.unix_micros("delivered_at") - F.unix_micros("shipped_at")
    times = orders.groupBy(F.trunc(utc_date("shipped_at"), "month").alias("ship_month"), "carrier", took.alias("took")).agg(F.count("*").alias("orders"))
    group = Window.partitionBy("ship_month", "carrier")
    delivered = F.sum(F.when(F.col("took").isNotNull(), F.col("orders")).otherwise(0))
    ranked = times.select("*", F.sum("orders").over(group.orderBy(F.asc_nulls_last("took"))).alias("upto"), delivered.over(group).alias("delivered"))

    def hours(percent: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("delivered") * percent, F.col("took"))) / MICROS_PER_HOUR

    return ranked.groupBy("ship_month", "carrier").agg(
        F.sum("orders").alias("shipped"), F.max("delivered").alias("delivered"), hours(50).alias("median_hours"), hours(95).alias("p95_hours"))


def order_delivery_times(spark: SparkSession, tables: str) -> DataFrame:
    """Delivery times by carrier and month, to compare carriers."""
    return delivery_times(read_table(spark, tables, ORDER_CHANGES))
