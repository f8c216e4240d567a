"""Column expressions shared by the reports.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation and never calls back into Python.
The ``try_`` forms are used wherever a value may not fit, so the expressions
behave the same with ANSI mode on or off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Optional sign followed by digits: the only text accepted as a whole number.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: ColumnOrName) -> Column:
    """Removes surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def whole_number(c: ColumnOrName, ignore_padding: bool = True) -> Column:
    """Reads text as a whole number (``bigint``), or null.

    Accepts an optional sign and digits.  With ``ignore_padding`` surrounding
    white space is removed first; any other text, and numbers beyond the
    64-bit range, give null.
    """
    text = strip_whitespace(c) if ignore_padding else col(c)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding ``value``'s wall-clock time.

    Built from text, so neither the Python process's zone nor the session's
    zone shifts it (a ``datetime`` literal would pass through both).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def hour_of_day(ts: ColumnOrName) -> Column:
    """Hour (0 to 23) of a timestamp's wall-clock time.

    For ``timestamp_ntz`` columns no zone conversion happens; for
    ``timestamp`` columns the session time zone applies.
    """
    return F.hour(col(ts))


def pickup_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp's wall-clock time."""
    return F.to_date(col(ts))


def truncate_bucket(value: ColumnOrName) -> Column:
    """Whole-number bucket of a double, truncated toward zero.

    -0.9 falls in bucket 0 and -1.5 in bucket -1.  NaN, infinities and values
    whose truncation leaves the 32-bit range give null rather than a clamped
    or wrapped bucket.
    """
    return col(value).try_cast("int")


def bucket_upper_bound(bucket: ColumnOrName) -> Column:
    """The bucket plus one, null on 32-bit overflow."""
    return F.try_add(col(bucket), F.lit(1))


def format_statistic(value: ColumnOrName, decimals: int = 1) -> Column:
    """Text with a fixed number of decimals and comma thousands separators.

    Rounds half-even on the double's exact binary value, so 0.15 gives
    ``'0.1'`` and 1234.56 gives ``'1,234.6'``.
    """
    return F.format_number(col(value), decimals)


def render_line(key: ColumnOrName, value: ColumnOrName, sep: str = " ") -> Column:
    """Joins a key and a value as one text line, for example ``'9 2'``."""
    return F.concat_ws(sep, col(key).cast("string"), col(value).cast("string"))


def duration_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative when end is
    earlier).

    Subtracting two ``timestamp_ntz`` values gives an exact interval between
    the wall-clock times, whatever the session time zone; the interval is
    then read as seconds.  (``timestampdiff`` would pass wall-clock values
    through the session zone and add or drop an hour at daylight-saving
    changes.)
    """
    seconds = (col(end) - col(start)).cast("interval second").cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact for ``bigint``."""
    v = col(value)
    return ((v - F.pmod(v, F.lit(divisor))) / F.lit(divisor)).cast("bigint")
