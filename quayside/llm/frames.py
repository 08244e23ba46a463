"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(doc_id: str = "doc_id") -> Column:
    """``doc_id`` as a long that orders documents; rows without one count as one document before all others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))


def replace_columns(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``df`` with ``values`` added, each in the place of any column of the same name (case ignored)."""
    lowered = {name.lower() for name in values}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in lowered]
    return df.select(*kept, *[value.alias(name) for name, value in values.items()])


def in_training_part(doc_id: str = "doc_id") -> Column:
    """True for the four fifths of documents that models may learn from; the rest is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0, F.lit(False))
