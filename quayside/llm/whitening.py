"""Whitened embeddings: projections on the principal components, each with a variance of one.

The covariance of all distinct vectors is summed up by Spark.  Only that small square matrix reaches the
driver, where spectral divide and conquer (``quayside.llm.spectral``) finds its components.  They are sent
to the tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.spectral import eigen_components
from quayside.session import cut_lineage, read_table

COMPONENTS = 16
SCALE = 64
OFFSET = 1_000_000
LARGEST = 2.0**34  # vectors with larger entries can't be summed exactly
_MAX_LONG = (1 << 63) - 1

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the usable rows, with x = floor(64 * entry) + 1000000."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    whole = F.transform(entries, lambda c: F.floor(c * SCALE).cast("long") + OFFSET)
    return vectors.where(usable & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), whole.alias("x"))


def _summed(vectors: DataFrame, size: int, kind: str, measure: Callable[[np.ndarray], np.ndarray]) -> list:
    """Sums over all rows of what ``measure`` returns, flat, for a matrix with a vector in each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = measure(batch.column(0).flatten().to_numpy().reshape(-1, size)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "total"])

    parts = vectors.select("x").mapInArrow(run, f"place int, total {kind}")
    exact = F.col("total").cast("decimal(38,0)") if kind == "long" else F.col("total")
    return [r[1] for r in sorted(parts.groupBy("place").agg(F.sum(exact)).collect())]


def _exact_squares(rows: np.ndarray) -> list[int | None]:
    """Sum of squares of each row of whole numbers, null where it exceeds a long."""
    if (rows.astype(np.float64) ** 2).sum(axis=1).max(initial=0) < 2.0**62:
        return (rows**2).sum(axis=1).tolist()
    sums = [sum(v * v for v in row) for row in rows.tolist()]
    return [s if s <= _MAX_LONG else None for s in sums]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every row of ``vectors`` (vec_id, embedding) on the leading principal components.

    Entries count as whole numbers x = floor(64 * entry) + 1000000.  The components are fitted to all
    distinct vectors, each once.  Returns, for each row and component (numbered from 1 by falling variance),
    vec_id, component, n (distinct vectors), deviation (squared length of n * x less the sum of all distinct
    vectors; null where that exceeds a long), whitened (the projection, scaled to a variance of one),
    explained (the component's share of the variance) and identity_error (how far the covariance of the
    whitened vectors is from the identity at most; the same in every row).

    Vectors that are null or empty, or hold null, non-finite or huge entries (from 2**34), take no part, nor
    do those whose length isn't the most common one (of equally common lengths, the largest counts).  Rows
    keep a null vec_id, repeated rows are returned repeatedly, other columns are ignored.  Components
    without variance are left out, so there are no rows if all vectors are equal or there are none.
    """
    spark = vectors.sparkSession
    usable = cut_lineage(_whole_vectors(vectors), "whole_vectors")
    common = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], WHITENED)
    size = common["size"]
    usable = usable.where(F.size("x") == size)
    fitted = cut_lineage(usable.select("x").distinct(), "fitted_vectors")

    n = fitted.count()
    sums = [int(s) for s in _summed(fitted, size, "long", lambda x: x.sum(axis=0))]
    # With S = n * base + rest, n * x - S is n * (x - base) - rest: no large numbers cancel each other.
    base = np.array([s // n for s in sums], dtype=np.int64)
    rest = np.array([s % n for s in sums], dtype=np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        away = x - base
        if n * float(np.abs(away).max(initial=0)) >= 2.0**62:
            away = away.astype(object)  # whole numbers of any size
        return n * away - rest

    fractions = lambda rows: (rows / n).astype(np.float64)

    def products(x: np.ndarray) -> np.ndarray:
        own = fractions(centred(x))
        return own.T @ own

    covariance = np.array(_summed(fitted, size, "double", products)).reshape(size, size) / n
    variances, directions = eigen_components(covariance)
    kept = min(components, int((variances > 1e-12 * max(variances[0], 0)).sum()))
    if not kept:
        return spark.createDataFrame([], WHITENED)
    explained = variances[:kept] / np.trace(covariance)
    projection = directions[:, :kept] / np.sqrt(variances[:kept])

    def whitened_products(x: np.ndarray) -> np.ndarray:
        own = np.hstack([fractions(centred(x)) @ projection, np.ones((len(x), 1))])
        return own.T @ own

    moments = np.array(_summed(fitted, size, "double", whitened_products)).reshape(kept + 1, kept + 1) / n
    spread = moments[:kept, :kept] - np.outer(moments[kept, :kept], moments[kept, :kept])
    identity_error = float(np.abs(spread - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = centred(batch.column(1).flatten().to_numpy().reshape(-1, size))
            count = len(rows)
            each = np.repeat(np.arange(count), kept)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), count)),
                    pa.array(np.full(count * kept, n, dtype=np.int64)),
                    pa.array(_exact_squares(rows), pa.int64()).take(pa.array(each)),
                    pa.array((fractions(rows) @ projection).ravel()),
                    pa.array(np.tile(explained, count)),
                    pa.array(np.full(count * kept, identity_error)),
                ],
                names=[c.split()[0] for c in WHITENED.split(", ")],
            )

    return usable.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their sixteen leading principal components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
