"""Exact nearest vectors by inner product, with candidates ruled out from segment statistics.

For each vector, the mean and the deviation of its segments bound the distance to any other vector from
below, and so the inner product from above.  Bounds are computed with few, then with more segments;
exact products are computed only for candidates that no bound has ruled out.  Queries and candidates
meet in blocks of bounded size, and each pair of blocks returns only its best rows per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import cut_lineage, read_table

SCALE = 256
SEGMENTS = (1, 4, 16)
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192


def _pack(block: int) -> Callable:
    """Function over batches of (vec_id, embedding) that packs the usable vectors into blocks of whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), block):
                part = batch.slice(low, block)
                rows = part.column(1).to_pylist()
                usable = [i for i, v in enumerate(rows) if v is not None and None not in v and np.isfinite(v).all()]
                if not usable:
                    continue
                size = max(len(rows[i]) for i in usable)
                values = np.zeros((len(usable), size))
                for at, i in enumerate(usable):
                    values[at, : len(rows[i])] = rows[i]
                ids = part.column(0).to_numpy()[usable].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()]), pa.array([np.floor(values * SCALE).tobytes()]), pa.array([size], pa.int32())],
                    names=["ids", "vectors", "size"],
                )

    return run


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, scaled so that products of two rows bound the inner product."""
    parts = [p for p in np.array_split(vectors, segments, axis=1) if p.shape[1]]
    means = [p.mean(axis=1) for p in parts]
    deviations = [np.sqrt(((p - m[:, None]) ** 2).sum(axis=1)) for p, m in zip(parts, means, strict=True)]
    lengths = [p.shape[1] ** 0.5 for p in parts]
    return np.stack([m * s for m, s in zip(means, lengths, strict=True)] + deviations, axis=1)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple:
    """(query index, candidate index, score) of each query's ``k`` best candidates, ties to smaller ids."""
    other = query_ids[:, None] != ids[None, :]
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max() + 1e-6
    least = np.full(len(queries), -np.inf)
    alive = other
    for segments in SEGMENTS:
        bound = _statistics(queries, segments) @ _statistics(vectors, segments).T
        bound[~alive] = -np.inf
        if len(ids) > k:  # the most promising candidates set the score to beat
            hopeful = np.argpartition(-bound, k - 1, axis=1)[:, :k]
            scores = np.einsum("qd,qkd->qk", queries, vectors[hopeful])
            scores[~np.take_along_axis(alive, hopeful, axis=1)] = -np.inf
            least = np.maximum(least, scores.min(axis=1))
        alive = alive & (bound >= (least - slack)[:, None])
    columns = np.flatnonzero(alive.any(axis=0))
    scores = queries @ vectors[columns].T
    query, at = np.nonzero(alive[:, columns] & (scores >= least[:, None]))
    score, candidate = scores[query, at], columns[at]
    order = np.lexsort((ids[candidate], -score, query))
    query, candidate, score = query[order], candidate[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], candidate[rank < k], score[rank < k]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both hold vec_id and embedding.  Each component counts as the whole number floor(256 * x), and scores
    are exact up to 2**53.  Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query never finds its own vec_id.  Rows without vec_id, and vectors that are null or hold a null or
    non-finite component, take no part.  A shorter vector counts as padded with zeros.  Repeated queries
    give one result, repeated candidates are one candidate.
    """
    columns = [F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")]
    schema = "ids binary, vectors binary, size int"
    pack = lambda df, block: df.select(*columns).where("vec_id is not null").mapInArrow(_pack(block), schema)
    asked = cut_lineage(pack(queries, QUERY_BLOCK), "query_blocks").toDF("query_ids", "queries", "query_size")
    against = cut_lineage(pack(vectors, CANDIDATE_BLOCK), "vector_blocks")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], dtype=np.int64) for c in ("query_ids", "ids"))
                wide = max(row["query_size"], row["size"])
                blocks = []
                for name, own, n in (("queries", row["query_size"], len(query_ids)), ("vectors", row["size"], len(ids))):
                    values = np.frombuffer(row[name], dtype=np.float64).reshape(n, own)
                    blocks.append(np.pad(values, ((0, 0), (0, max(1, wide) - own))))
                _, new = np.unique(ids, return_index=True)
                query, candidate, found = best_in_block(query_ids, blocks[0], ids[new], blocks[1][new], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(ids[new][candidate]), pa.array(found.astype(np.int64))],
                    names=["query_id", "vec_id", "score"],
                )

    # Every block of queries meets every block of vectors: pairs of blocks, not of rows.
    best = asked.crossJoin(against).mapInArrow(score, "query_id long, vec_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth vec_id, searched among all rows."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
