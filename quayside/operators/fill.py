"""Forward fill ("last observation carried forward") over keyed, ordered event series.

A plain ``last(c, ignorenulls=True)`` window partitioned by the series key sends every row of one key
to one task, so a hot instrument (a tenth of all quotes) or a key-less global order (the pivot view)
would serialise the job.  ``forward_fill`` therefore cuts each key's timeline into slices (``bucket``):

1. every slice is filled on its own, in parallel, by a window partitioned by (key, slice);
2. each slice's last non-null value per column is found with a map-side combinable ``max_by``;
3. a window over that small per-(key, slice) summary yields, for each slice, the value carried in
   from all earlier slices;
4. those carry-in rows are unioned in front of their slice before step 1, so the single window of
   step 1 already sees them - no join back to the large side is needed.

With ``bucket=None`` the classic single window is used (fine when no key is hot).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "__slice"
_CARRY = "__carry_row"


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Replace each null in ``values`` by the key's latest earlier non-null value, column by column.

    ``keys`` group the series (a null key is its own group; an empty list means one global series),
    ``order`` are ascending sort columns with nulls first, ``values`` the columns to fill.  ``bucket``
    is an optional column that must be non-decreasing along ``order`` within a key (for example the
    hour of the event time); it only splits the work and never changes the result.
    Columns keep their names and positions; rows are not reordered.
    """
    keys, order, values = list(keys), list(order), list(values)
    if not values:
        return df
    if bucket is None:
        if keys:
            w = Window.partitionBy(*keys)
        else:
            w = Window.partitionBy()
        w = w.orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select(
            *[F.last(c, ignorenulls=True).over(w).alias(c) if c in values else F.col(c) for c in df.columns]
        )

    columns = df.columns
    sliced = df.withColumn(_SLICE, bucket)
    order_key = F.struct(*[F.col(c) for c in order])

    # Step 2: the last non-null value of every column within each (key, slice).
    summary = sliced.groupBy(*keys, _SLICE).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(c) for c in values]
    )
    # Step 3: value carried into each slice from the key's earlier slices.
    w_carry = (
        Window.partitionBy(*keys)
        .orderBy(F.col(_SLICE).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = summary.select(
        *keys, _SLICE, *[F.last(c, ignorenulls=True).over(w_carry).alias(c) for c in values]
    ).where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in values]))

    # Step 4: carry rows sort before the slice's own rows; one window fills both.
    fillers = []
    for field in df.schema.fields:
        if field.name in keys or field.name in values:
            fillers.append(F.col(field.name))
        else:
            fillers.append(F.lit(None).cast(field.dataType).alias(field.name))
    carry_rows = carry.select(*fillers, _SLICE, F.lit(0).alias(_CARRY))
    data_rows = sliced.select(*columns, _SLICE, F.lit(1).alias(_CARRY))
    both = data_rows.unionByName(carry_rows)

    w = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(F.col(_CARRY), *_order_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = both.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in values else F.col(c) for c in columns],
        F.col(_CARRY),
    )
    return filled.where(F.col(_CARRY) == 1).drop(_CARRY)


def pivot_fill(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    key_values: Sequence,
    names: Sequence[str] | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Append, for every key value ``k``, columns holding k's latest non-null ``values`` as of each row.

    The order is global (across keys): a row of key 20 shows key 10's state.  The input columns stay
    as they are (unfilled).  ``names`` gives the column prefix per key value (default ``str(k)``), so
    columns are ``<prefix>_<value>``, key by key, values in the given order.  ``key_values`` must be a
    bounded list: it fixes the output width and never filters rows.
    """
    key_values = list(key_values)
    prefixes = list(names) if names is not None else [str(k) for k in key_values]
    if len(prefixes) != len(key_values):
        raise ValueError("names must match key_values one to one")
    wide = []
    for k, p in zip(key_values, prefixes):
        for v in values:
            wide.append(F.when(F.col(key) == F.lit(k), F.col(v)).alias(f"{p}_{v}"))
    widened = df.select("*", *wide)
    wide_names = [f"{p}_{v}" for p in prefixes for v in values]
    return forward_fill(widened, keys=[], order=order, values=wide_names, bucket=bucket)
