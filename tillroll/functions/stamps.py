"""Audit stamps and surrogate keys.

Callers may pass a fixed time or date so that runs are repeatable; by default Spark's
`current_timestamp()` gives one value per query (per micro-batch in a stream).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_timestamp(at: dt.datetime | None = None) -> Column:
    """The run's time: `at` if given, else the query's current timestamp."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def run_date(on: dt.date | None = None) -> Column:
    """The run's date: `on` if given, else the query's current date."""
    return F.current_date() if on is None else F.lit(on).cast("date")


def surrogate_key() -> Column:
    """A bigint distinct on every row of one DataFrame evaluation; not consecutive, not stable."""
    return F.monotonically_increasing_id()
