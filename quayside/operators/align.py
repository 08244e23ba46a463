"""Projections that line a DataFrame up with another schema or flatten nested records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def align_to_schema(
    df: DataFrame, schema: StructType, allow_missing: bool = True
) -> tuple[DataFrame, list[str]]:
    """Project ``df`` onto ``schema`` by exact column name.

    Columns of ``schema`` absent from ``df`` become typed nulls (or raise when ``allow_missing`` is
    false); present columns are cast to the schema's type.  Returns the aligned DataFrame and the
    names of ``df`` columns that have no place in the schema - those are reported, never silently
    dropped.
    """
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing and not allow_missing:
        raise ValueError(f"columns {missing} are missing from the rows")
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    if extra:
        log.warning("columns not in the target schema: %s", extra)
    return df.select(*cols), extra


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Expand each top-level struct column into ``<parent><sep><child>`` columns, one level deep.

    Non-struct columns come first in their order, then each struct's children in schema order.
    Deeper structs and arrays stay as they are.  A generated name equal to another column name raises.
    """
    flat = [f.name for f in df.schema.fields if not isinstance(f.dataType, StructType)]
    nested = [f for f in df.schema.fields if isinstance(f.dataType, StructType)]
    cols = [F.col(f"`{c}`") for c in flat]
    names = list(flat)
    for f in nested:
        for child in f.dataType.fields:
            name = f"{f.name}{sep}{child.name}"
            cols.append(F.col(f"`{f.name}`").getField(child.name).alias(name))
            names.append(name)
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"flattening would create duplicate columns {dupes}")
    return df.select(*cols)
