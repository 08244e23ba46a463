"""Trade and quote feeds under their declared event schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

# Declared event schemas: id and event time (epoch milliseconds) followed by the feed's measures.
TRADE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("timestamp", LongType()),
        StructField("price", DoubleType()),
        StructField("quantity", DoubleType()),
    ]
)
QUOTE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("timestamp", LongType()),
        StructField("bid", DoubleType()),
        StructField("ask", DoubleType()),
    ]
)


def typed_event_scan(
    df: DataFrame,
    schema: StructType,
    mapping: Mapping[str, str | Column] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Project any table onto a declared event schema.

    ``mapping`` names, per schema field, the source column or expression (default: the field's own
    name).  Each value is cast to the declared type; nulls stay null.  ``keep`` lists extra columns
    carried in front (for example the feed sequence number), unchanged.  Every other column is dropped.
    """
    mapping = dict(mapping or {})
    cols = [F.col(c) for c in keep]
    for field in schema.fields:
        src = mapping.get(field.name, field.name)
        expr = F.col(src) if isinstance(src, str) else src
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def event_union(*frames: DataFrame) -> DataFrame:
    """Concatenate event tables by column name, keeping duplicates; absent columns become typed nulls."""
    if not frames:
        raise ValueError("event_union needs at least one DataFrame")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def labelled_events(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Trades and quotes as one table with a ``kind`` column ('trade' / 'quote') and the union of columns.

    Columns: kind, seq, id, timestamp, bid, ask, price, quantity, received_at.
    """
    t = trades.select(
        F.lit("trade").alias("kind"), "seq", "id", "timestamp",
        F.lit(None).cast("double").alias("bid"), F.lit(None).cast("double").alias("ask"),
        F.col("price").cast("double").alias("price"), F.col("quantity").cast("double").alias("quantity"),
        "received_at",
    )
    q = quotes.select(
        F.lit("quote").alias("kind"), "seq", "id", "timestamp",
        F.col("bid").cast("double").alias("bid"), F.col("ask").cast("double").alias("ask"),
        F.lit(None).cast("double").alias("price"), F.lit(None).cast("double").alias("quantity"),
        "received_at",
    )
    return event_union(t, q)
