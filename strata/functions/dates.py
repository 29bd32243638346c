"""Date rules for raw extracts.

Sales extracts carry dates as integers holding ``yyyyMMdd`` digits.  Zero,
values of the wrong width and impossible calendar dates cannot be read and
become NULL rather than failing the load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.util import as_col

INT_DATE_FORMAT = "yyyyMMdd"

# Causes reported for a raw integer date, in the order they are tested.
CAUSE_NULL = "null"
CAUSE_ZERO = "zero"
CAUSE_LENGTH = "length"
CAUSE_INVALID = "invalid"
CAUSE_OK = "ok"


def int_date_text(c: Column | str) -> Column:
    return as_col(c).cast("string")


def parse_int_date(c: Column | str) -> Column:
    """Date from ``yyyyMMdd`` digits; NULL for 0, other widths or non-dates."""
    s = int_date_text(c)
    return F.when((F.length(s) == 8) & (as_col(c) != 0), F.try_to_date(s, INT_DATE_FORMAT))


def int_date_cause(c: Column | str) -> Column:
    """Why a raw integer date does or does not parse (first match wins)."""
    c = as_col(c)
    s = int_date_text(c)
    return (F.when(c.isNull(), F.lit(CAUSE_NULL))
            .when(c == 0, F.lit(CAUSE_ZERO))
            .when((c < 0) | (F.length(s) != 8), F.lit(CAUSE_LENGTH))
            .when(F.try_to_date(s, INT_DATE_FORMAT).isNull(), F.lit(CAUSE_INVALID))
            .otherwise(F.lit(CAUSE_OK)))


def to_day(c: Column | str) -> Column:
    """Date part of a timestamp."""
    return as_col(c).cast("date")


def day_before(c: Column | str) -> Column:
    return F.date_sub(as_col(c), 1)


def not_after(c: Column | str, as_of: dt.datetime) -> Column:
    """The date, or NULL when it lies after the day of ``as_of``."""
    c = as_col(c)
    return F.when(c <= F.lit(as_of.date()), c)


def as_timestamp_ntz(value: dt.datetime) -> Column:
    """The wall-clock time, whatever the time zones of process and session."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
