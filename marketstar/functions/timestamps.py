"""Strict parsing of the exports' timestamp text.

The exports keep lifecycle dates as text ``yyyy-MM-dd HH:mm:ss``. Only text of exactly
that shape that names a real time becomes a timestamp without zone; anything else
(empty, slashes, a bare date, month 13, 24:00:00) is null. The shape test is a regular
expression and the calendar test a ``try_cast``, so the whole check stays in codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of the text; ``$`` would also match before a final line break.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def strict_timestamp(col: Column | str) -> Column:
    """``timestamp_ntz`` of text exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def _ntz_seconds(ts: Column) -> Column:
    # Whole-second difference base: the interval from a fixed origin, free of time zones.
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", origin, ts).cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional hours; null when either side is null."""
    return (_ntz_seconds(end) - _ntz_seconds(start)) / F.lit(3600.0)


def days_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional days; null when either side is null."""
    return (_ntz_seconds(end) - _ntz_seconds(start)) / F.lit(86400.0)
