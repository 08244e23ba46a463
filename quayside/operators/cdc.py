"""Change capture and keyed merges between a source table and its warehouse copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_capture(
    source: DataFrame, target: DataFrame, key: str, compare: Sequence[str], casts: dict[str, str] | None = None
) -> DataFrame:
    """Classify every key of either side: inserted, deleted, updated or unchanged.

    ``target`` must hold one row per key.  Columns in ``compare`` are compared null-safely (two nulls
    are equal), after the casts in ``casts`` (for example ``credit_limit`` as double).  Output: key,
    change, changed_columns (names of differing columns in ``compare`` order; empty unless updated).
    """
    casts = casts or {}

    def side(df: DataFrame, tag: str) -> DataFrame:
        cols = [(F.col(c).cast(casts[c]) if c in casts else F.col(c)).alias(f"{tag}_{c}") for c in compare]
        return df.select(F.col(key), *cols, F.lit(True).alias(f"__in_{tag}"))

    j = side(source, "s").join(side(target, "t"), key, "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}")), F.lit(c)) for c in compare]),
        lambda x: x.isNotNull(),
    )
    in_s, in_t = F.col("__in_s").isNotNull(), F.col("__in_t").isNotNull()
    change = (
        F.when(~in_t, "inserted").when(~in_s, "deleted").when(F.size(diffs) > 0, "updated").otherwise("unchanged")
    )
    empty = F.array().cast("array<string>")
    return j.select(
        key, change.alias("change"), F.when(in_s & in_t, diffs).otherwise(empty).alias("changed_columns")
    )


def merge_by_key(target: DataFrame, source: DataFrame, key: str, flag: str = "in_source") -> DataFrame:
    """Upsert ``source`` into ``target`` (one row per key on each side), in the target's columns.

    Keys in ``source`` take all source values (cast to the target types; columns the source lacks
    keep the target's value) and ``flag`` true; keys only in ``target`` keep their row and ``flag``
    false.  Applying the same source twice gives the same result.
    """
    t_cols = [f for f in target.schema.fields if f.name != flag]
    s = source.select(
        F.col(key).alias("__s_key"),
        *[F.col(f.name).cast(f.dataType).alias(f"__s_{f.name}") for f in t_cols if f.name in source.columns and f.name != key],
    )
    j = target.join(s, target[key] == s["__s_key"], "full_outer")
    from_source = F.col("__s_key").isNotNull()
    out = []
    for f in t_cols:
        if f.name == key:
            out.append(F.coalesce(F.col("__s_key"), F.col(key)).alias(key))
        elif f.name in source.columns:
            out.append(F.when(from_source, F.col(f"__s_{f.name}")).otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return j.select(*out, from_source.alias(flag))
