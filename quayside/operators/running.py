"""Running (prefix) maxima over a global order, computed slice by slice.

A running maximum over one global order is an associative scan: each slice of the order is
scanned on its own (a window partitioned by slice), and a small per-slice summary supplies the
maximum of all earlier slices.  No task ever holds more than one slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(
    df: DataFrame, order: Sequence[str], value: str, bucket: Column, out: str, initial: Column | None = None
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly before each row in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (for example the minute of arrival).  ``initial``
    is a value that precedes every row (null when absent).  Rows that tie on ``order`` keep their
    relative position arbitrarily, so ``order`` should be unique.
    """
    sl = "__slice"
    x = df.withColumn(sl, bucket)
    per_slice = x.groupBy(sl).agg(F.max(value).alias("__slice_max"))
    w_slices = Window.orderBy(F.col(sl).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(sl, F.max("__slice_max").over(w_slices).alias("__carry"))
    w_in = Window.partitionBy(sl).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    inside = x.withColumn("__inside", F.max(value).over(w_in)).join(carry, sl, "left")
    parts = [F.col("__inside"), F.col("__carry")] + ([initial] if initial is not None else [])
    # greatest() skips nulls, so a missing part never hides the others.
    return inside.withColumn(out, F.greatest(*parts)).drop(sl, "__inside", "__carry")
