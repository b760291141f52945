"""Strict parsing of landed text into typed columns.

Landed files hold text as written.  These expressions turn it into typed values with built-in
Spark functions only (no Python UDFs), so they stay inside whole-stage code generation.  Anything
that does not match the expected shape exactly becomes null instead of raising, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the parsers.  `\z` anchors at the very end: Java's `$` would also accept a
# trailing line terminator.
INT_TEXT = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DATE_TEXT = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer(c: Column | str, type_name: str) -> Column:
    text = F.trim(_col(c))
    return F.when(text.rlike(INT_TEXT), text.try_cast(type_name))


def parse_int(c: Column | str) -> Column:
    """Text trimmed of surrounding spaces that is an optional sign and digits within int range."""
    return _integer(c, "int")


def parse_bigint(c: Column | str) -> Column:
    """As `parse_int`, within bigint range."""
    return _integer(c, "bigint")


def parse_plain_double(c: Column | str) -> Column:
    """Plain decimal text (optional sign, digits, optional point and digits) as double."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_TEXT), c.try_cast("double"))


def parse_plain_float(c: Column | str) -> Column:
    """Plain decimal text as float, the money type of the notebook tables."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_TEXT), c.try_cast("float"))


def parse_iso_date(c: Column | str) -> Column:
    """A real calendar date written exactly `yyyy-MM-dd`, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def parse_dmy_date(c: Column | str) -> Column:
    """A real calendar date written exactly `dd-MM-yyyy` (two, two and four digits), else null."""
    c = _col(c)
    return F.when(c.rlike(DMY_DATE_TEXT), F.try_to_date(c, "dd-MM-yyyy"))


def cents(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Money rounded half-up to the cent as a decimal, so that sums are exact and repeatable.

    Float and double money do not add exactly (19.99 as a float widens to 19.98999977...); summing
    the decimal makes totals independent of row order and partitioning.
    """
    return _col(c).cast(f"decimal({precision},{scale})")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
