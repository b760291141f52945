"""Rescued values of a bronze table moved back to their columns, once a looser reading is agreed on."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.tables import Workspace
from tillroll.sources.rescue import RESCUED
from tillroll.streaming.bronze import BATCH

Reader = Callable[[Column], Column]


def prefixed_id(text: Column) -> Column:
    """`ORD-` and digits as int."""
    return F.when(text.rlike(r"^ORD-[0-9]+\z"), F.regexp_replace(text, "^ORD-", "").try_cast("int"))


def loose_date(text: Column) -> Column:
    """Year, month and day in this order, parted by `-` or `/`, with or without leading zeros."""
    shaped = text.rlike(r"^(?!0000)[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}\z")
    return F.when(shaped, F.translate(text, "/", "-").try_cast("date"))


def money(text: Column) -> Column:
    """Decimal text, maybe after `$`; a comma before exactly two final digits is a point."""
    value = F.translate(text, ",$", ".").try_cast("double")
    return F.when(text.rlike(r"^\$?[+-]?[0-9]+(\.[0-9]+|,[0-9]{2})?\z") & (F.abs(value) < float("inf")), value)


def whole_number(text: Column) -> Column:
    """A number with nothing but zeros after its point, as int."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\.0+\z"), F.regexp_replace(text, r"\.0+\z", "").try_cast("int"))


ORDER_READERS: dict[str, Reader] = {
    "OrderId": prefixed_id, "Date": loose_date, "Price": money, "Quantity": whole_number, "Revenue": money, "Channel": lambda text: text,
}


def restored_values(rows: DataFrame, readers: Mapping[str, Reader]) -> DataFrame:
    """Rows with each rescued value that its reader can read in its column, if that is null, and no longer in `_rescued_data`.

    `_restored` names the columns filled.
    """
    rescued = F.from_json(RESCUED, "map<string,string>")
    found = {name: F.when(F.col(f"`{name}`").isNull(), read(rescued[name])) for name, read in readers.items()}
    restored = F.concat(*[F.when(value.isNotNull(), F.array(F.lit(name))).otherwise(F.array().cast("array<string>")) for name, value in found.items()])
    # a step of its own: inside a lambda function, Spark takes the name of a replaced column for its new value
    rows = rows.withColumn("_restored", restored)
    left = F.map_filter(rescued, lambda name, _: ~F.array_contains("_restored", name))
    kept = F.when(F.size("_restored") == 0, F.col(RESCUED)).when(F.size(left) > 0, F.to_json(left))
    columns = {name: F.coalesce(F.col(f"`{name}`"), value) for name, value in found.items()}
    return rows.withColumns(columns | {RESCUED: kept})


def restore_rescued(ws: Workspace, table: str, new_columns: Mapping[str, str], readers: Mapping[str, Reader], layer: str = "bronze_rescued") -> DataFrame:
    """Widens a stored bronze table by `new_columns` and restores its readable rescued values; returns the table.

    Only the micro-batches that have such values are written anew, beside the old files, and the catalog moves
    to them afterwards.  A failed run leaves the table readable, and a run after a whole one changes nothing.
    """
    spark, name = ws.spark, ws.name(table, layer)
    known = {c.lower() for c in spark.table(name).columns}
    ws.add_columns(name, [c for c in new_columns.items() if c[0].lower() not in known])
    rows = restored_values(spark.table(name), readers)
    batches = [r[0] for r in rows.where(F.size("_restored") > 0).select(BATCH).distinct().collect()]
    if batches:
        target = ws.path(layer, f"{table}-restored-{uuid.uuid4().hex[:8]}")
        rows.where(F.col(BATCH).isin(batches)).drop("_restored").write.partitionBy(BATCH).parquet(target)
        for batch in batches:
            spark.sql(f"ALTER TABLE {name} PARTITION ({BATCH} = {batch}) SET LOCATION '{target}/{BATCH}={batch}'")
        spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name).drop(BATCH)
