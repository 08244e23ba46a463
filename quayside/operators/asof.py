"""Backward as-of join: attach to each left row the latest right row of its key at or before it.

Spark has no native as-of join.  A range or inequality join would pair every trade with every earlier
quote of its instrument, so instead both sides are merged into one ordered series and the right side's
row, packed into one struct, is forward filled (see ``operators.fill``).  Cost is one sort-based pass;
the time slicing of ``forward_fill`` keeps a hot key from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.fill import forward_fill

_SIDE = "__side"
_MATCH = "__match"
_LEFT = "__left"


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    right_cols: Sequence[str],
    right_names: Sequence[str] | None = None,
    tie: str | None = None,
    bucket_ms: int | None = 60_000,
) -> DataFrame:
    """For each ``left`` row, the ``right`` row with the same non-null key and the largest time
    at or before the left time (ties on time go to the largest ``tie`` value of the right side).

    Right rows with a null key or time never match; left rows without a match get nulls.  Output:
    all left columns, then ``right_cols`` renamed to ``right_names``.  One row per left row.
    ``bucket_ms`` slices each key's timeline so that a hot key is filled by many tasks.
    """
    right_cols = list(right_cols)
    right_names = list(right_names or right_cols)
    left_cols = left.columns
    packed = F.struct(*[F.col(c).alias(n) for c, n in zip(right_cols, right_names)])
    packed_type = right.select(packed).schema[0].dataType
    left_type = left.select(F.struct(*[F.col(c) for c in left_cols])).schema[0].dataType
    tie_type = right.schema[tie].dataType if tie else None

    l_rows = left.select(
        F.col(key).alias("__k"),
        F.col(time).alias("__t"),
        *([F.lit(None).cast(tie_type).alias("__tie")] if tie else []),
        F.lit(1).alias(_SIDE),
        F.lit(None).cast(packed_type).alias(_MATCH),
        F.struct(*[F.col(c) for c in left_cols]).alias(_LEFT),
    )
    r_rows = right.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("__k"),
        F.col(time).alias("__t"),
        *([F.col(tie).alias("__tie")] if tie else []),
        F.lit(0).alias(_SIDE),
        packed.alias(_MATCH),
        F.lit(None).cast(left_type).alias(_LEFT),
    )
    merged = l_rows.unionByName(r_rows)
    # Right rows sort before left rows at equal time, so "at or before" includes equal times.
    order = ["__t", _SIDE] + (["__tie"] if tie else [])
    bucket = F.floor(F.col("__t") / F.lit(bucket_ms)) if bucket_ms else None
    filled = forward_fill(merged, keys=["__k"], order=order, values=[_MATCH], bucket=bucket)
    return filled.where(F.col(_SIDE) == 1).select(
        *[F.col(_LEFT).getField(c).alias(c) for c in left_cols],
        *[F.col(_MATCH).getField(n).alias(n) for n in right_names],
    )
