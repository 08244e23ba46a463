"""Time slicing of epoch-millisecond event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(MS_PER_DAY)).cast("int"))


def floor_to(ms: str | Column, width_ms: int) -> Column:
    """Start of the ``width_ms`` slice holding an epoch-millisecond time (null stays null)."""
    return (F.floor(_c(ms) / F.lit(width_ms)) * F.lit(width_ms)).cast("long")


def slice_index(ms: str | Column, width_ms: int) -> Column:
    """Index of the ``width_ms`` slice holding an epoch-millisecond time (null stays null)."""
    return F.floor(_c(ms) / F.lit(width_ms)).cast("long")


def epoch_millis(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp column (truncating sub-millisecond digits)."""
    return F.unix_millis(_c(ts).cast("timestamp"))
