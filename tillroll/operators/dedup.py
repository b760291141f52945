"""Keep one row per key.

`latest_per_key` is `row_number() = 1` over a key window.  Catalyst turns that shape into a
`WindowGroupLimit` on both sides of the shuffle, so a hot key (one order id may hold a tenth of all
lines) is cut to one row per map partition before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tie_break(columns: Sequence[str]) -> list[Column]:
    """Ascending, nulls last: the repeatable choice among otherwise tied rows."""
    return [F.col(c).asc_nulls_last() for c in columns]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under `order`.  Null keys form one group, as in GROUP BY."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")

