"""Removal of replayed feed messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_replays(df: DataFrame, key: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per message key.  A replay repeats the whole message, so any copy may be kept.

    ``dropDuplicates`` aggregates map-side first, so replays collapse before the shuffle.
    """
    return df.dropDuplicates(list(key))


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per ``key``, the row with the greatest ``order`` tuple (all columns kept).

    Implemented as a ``max_by`` aggregate over a struct of the row, which combines map-side, so a
    key holding a third of all rows never has to be sorted or held by a single task.
    """
    key, order = list(key), list(order)
    rest = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order])).alias("__row")
    )
    return picked.select(*key, *[F.col("__row").getField(c).alias(c) for c in rest]).select(*df.columns)
