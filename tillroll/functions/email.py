"""Email address format check as a native regular expression (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted address shape: a local part of ASCII letters, digits and `._%+-`, an at sign, a host of
# ASCII letters, digits, dots and hyphens, then a dot and two or more ASCII letters.  One trailing
# line feed is tolerated (`\n?\z`); a carriage return is not.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?\z"


def is_valid_email(c: Column | str) -> Column:
    """True when the whole address matches `EMAIL_PATTERN`; null gives false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))
