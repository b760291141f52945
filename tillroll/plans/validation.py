"""Checks of landed order lines against the silver orders table before writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_int, parse_iso_date, parse_plain_float
from tillroll.operators.tables import TableSpec, Workspace
from tillroll.plans.silver import SILVER_ORDERS
from tillroll.sources.rescue import rescue_frame, rescued_counts, ORDERS_SCHEMA
from tillroll.sources.tables import ORDER_FILES, read_table

# Target column of the silver orders table, its landed source column and the parser to its type.
ORDER_TARGETS = [
    ("order_id", "OrderId", parse_int),
    ("order_date", "Date", parse_iso_date),
    ("product", "Product", None),
    ("category", "Category", None),
    ("price", "Price", parse_plain_float),
    ("quantity", "Quantity", parse_int),
    ("revenue", "Revenue", parse_plain_float),
]


def write_violations(order_files: DataFrame, table: TableSpec = SILVER_ORDERS) -> DataFrame:
    """Per target column, in table order: values that do not convert, and NOT NULL violations."""
    not_null = set(table.not_null)
    aggs = []
    for target, source, parser in ORDER_TARGETS:
        src = F.col(source)
        value = src if parser is None else parser(src)
        aggs.append(F.count_if(src.isNotNull() & value.isNull()).alias(f"cast_{target}"))
        nulls = F.count_if(value.isNull()) if target in not_null else F.lit(0).cast("bigint")
        aggs.append(nulls.alias(f"null_{target}"))
    totals = order_files.agg(*aggs)
    rows = [
        F.struct(F.lit(t).alias("column_name"), F.col(f"cast_{t}").alias("cast_failures"),
                 F.col(f"null_{t}").alias("null_violations"))
        for t, _, _ in ORDER_TARGETS
    ]
    return totals.select(F.inline(F.array(*rows)))


def validated_orders_write(ws: Workspace, order_files: DataFrame) -> DataFrame:
    """Write landed lines into silver orders only if no NOT NULL column would be null; a
    violating row aborts the write inside its own plan and the table stays unchanged."""
    typed = order_files.select(*[
        (F.col(s) if p is None else p(F.col(s))).alias(t) for t, s, p in ORDER_TARGETS
    ]).withColumn("run_date_time", F.current_timestamp())
    return ws.replace(SILVER_ORDERS, typed)


def validate_silver_orders_write(spark: SparkSession, tables: str, ws: Workspace | None = None) -> DataFrame:
    """Violations per silver orders column; the landed lines are written only if no id is missing."""
    ws = ws or Workspace.from_session(spark, run="validated_orders")
    files = read_table(spark, tables, ORDER_FILES)
    found = write_violations(files)
    report = spark.createDataFrame(found.collect(), found.schema)  # a row for each column
    if report.where("null_violations > 0").isEmpty():
        validated_orders_write(ws, files)
    return report


def landed_orders_rescued(order_files: DataFrame) -> DataFrame:
    """Landed order lines typed to the bronze schema with rescued data.  Empty text counts as a
    missing value, as an empty CSV field does."""
    fields = [c for c in order_files.columns if c not in ("source_file", "line_no", "landed_at")]
    texts = order_files.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in fields])
    return rescue_frame(texts, ORDERS_SCHEMA)


def rescued_values_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per column, how many landed order lines had a value rescued."""
    return rescued_counts(landed_orders_rescued(read_table(spark, tables, ORDER_FILES)))
