"""Column expressions shared by the jobs: strict text parsing, audit stamps, format checks."""

from tillroll.functions.parsing import (
    parse_int,
    parse_bigint,
    parse_plain_double,
    parse_plain_float,
    parse_iso_date,
    parse_dmy_date,
    cents,
    utc_date,
)
from tillroll.functions.stamps import run_timestamp, run_date, surrogate_key
from tillroll.functions.email import EMAIL_PATTERN, is_valid_email

__all__ = [
    "parse_int",
    "parse_bigint",
    "parse_plain_double",
    "parse_plain_float",
    "parse_iso_date",
    "parse_dmy_date",
    "cents",
    "utc_date",
    "run_timestamp",
    "run_date",
    "surrogate_key",
    "EMAIL_PATTERN",
    "is_valid_email",
]
