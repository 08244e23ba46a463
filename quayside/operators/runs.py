"""The latest earlier value that differs from the current one, over keyed, ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE, _AT, _CARRIED = "__slice", "__at", "__carried"


def _previous_in(window, value: str) -> Column:
    """Within runs of equal values, the value before the run."""
    before = F.lag(value).over(window)
    return F.when(before != F.col(value), before)


def previous_different(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, bucket: Column
) -> DataFrame:
    """Add ``out``: for each row, the ``value`` of the key's latest earlier row that has another value.

    ``value`` must not be null and ``order`` must be unique within a key; ``bucket`` is non-decreasing along
    ``order`` and only splits the work.  Each (key, bucket) slice is ordered on its own.  What a slice needs
    to know of all earlier ones are two rows, the last one and the last one with another value, so these
    are put in front of it, however long a run of equal values is.
    """
    keys, order = list(keys), list(order)
    rows = df.withColumn(_SLICE, bucket).withColumn(_AT, F.struct(*order))

    # The last two different values of each slice.
    latest = rows.groupBy(*keys, _SLICE, value).agg(F.max(_AT).alias(_AT))
    newest_first = Window.partitionBy(*keys, _SLICE).orderBy(F.desc(_AT))
    ends = latest.withColumn("__n", F.row_number().over(newest_first)).where("__n <= 2")
    # Over these few rows, the value before the run in which a slice ends.
    in_order = Window.partitionBy(*keys).orderBy(_AT)
    to_here = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = ends.withColumn("__change", _previous_in(in_order, value))
    ends = ends.withColumn("__other", F.last("__change", ignorenulls=True).over(to_here)).where("__n = 1")
    carried = ends.select(
        *keys, _SLICE, F.lag(value).over(in_order).alias("__last"), F.lag("__other").over(in_order).alias("__other")
    )
    pair = F.array(F.struct(F.lit(0).alias(_CARRIED), F.col("__other").alias(value)), F.struct(F.lit(1).alias(_CARRIED), F.col("__last").alias(value)))
    carried = carried.select(*keys, _SLICE, F.inline(pair)).where(F.col(value).isNotNull())

    both = rows.withColumn(_CARRIED, F.lit(2)).unionByName(carried, allowMissingColumns=True)
    in_slice = Window.partitionBy(*keys, _SLICE).orderBy(_CARRIED, _AT)
    to_here = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("__change", _previous_in(in_slice, value))
    both = both.withColumn(out, F.last("__change", ignorenulls=True).over(to_here))
    return both.where(F.col(_CARRIED) == 2).select(*df.columns, out)
