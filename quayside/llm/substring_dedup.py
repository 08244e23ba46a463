"""Removal of passages that occur earlier in the corpus, found through fixed-block anchors.

Every document is cut into non-overlapping reference blocks of half the passage length, so any passage
of full length holds at least one whole block.  Every rolling window of block length probes the blocks
of all documents.  Passages around a hit are then compared whole, and runs of repeated passages make
up the maximal repeats that are removed.

Documents travel in chunks of neighbouring doc_ids.  A chunk sends each distinct hash once, however
often it holds it, and gets back only the hashes that other chunks hold as well, so a passage shared by a
third of the corpus costs one entry per chunk.  All steps read the same exchange of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import document_key
from quayside.llm.words import inside_rows, window_hashes, word_hashes
from quayside.session import read_table

WIDTH = 20
CHUNK_BYTES = 8 << 20


def _by_bucket(chunk: int, buckets: np.ndarray, keys: np.ndarray) -> pa.Table:
    """One row per bucket with its keys as bytes; ``buckets`` must be sorted."""
    borders = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1)) if len(buckets) else np.zeros(1, dtype=np.int64)
    blobs = [keys[a:b].tobytes() for a, b in zip(borders, borders[1:], strict=False)]
    return pa.table(
        {
            "bucket": pa.array(buckets[borders[:-1]], pa.int32()),
            "chunk": pa.array([chunk] * len(blobs), pa.int32()),
            "keys": pa.array(blobs, pa.binary()),
        }
    )


def _anchors(words: np.ndarray, firsts: np.ndarray, block: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket << 32 | 31 hash bits << 1 for each rolling window, whether it is a reference block)."""
    hashes = window_hashes(words, block)
    start = np.arange(len(hashes)) - np.repeat(firsts[:-1], np.diff(firsts))[: len(hashes)]
    bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
    return (bucket << np.uint64(32) | (hashes & np.uint64(0x7FFFFFFF)) << np.uint64(1)).astype(np.int64), start % block == 0


def _repeated(keys: np.ndarray) -> np.ndarray:
    """The values found more than once in a sorted array."""
    return np.unique(keys[1:][keys[1:] == keys[:-1]])


def _within(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``chosen``."""
    if not len(chosen):
        return np.zeros(len(values), dtype=bool)
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


def _answers(table: pa.Table, dtype: type, shift: int) -> np.ndarray:
    """Keys sent back to a chunk, sorted; with ``shift`` the bucket is put in front again."""
    parts = [
        np.frombuffer(keys, dtype=dtype).astype(np.uint64) | np.uint64(bucket << shift if shift else 0)
        for bucket, keys in zip(table["bucket"].to_pylist(), table["keys"].to_pylist(), strict=True)
    ]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, dtype=np.uint64)


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove each word covered by ``width`` consecutive words that also occur earlier in the corpus.

    Earlier means in a document of smaller doc_id, or further up in the same document.  Words are runs of
    characters other than ASCII white space, compared as they are; passages are judged on the input.
    Returns doc_id, n_words, n_removed, text (the kept words, joined by one space) and repeats, the
    removed runs as (start, length) in words.  A null text has no words.  Rows that share a doc_id count as
    the same document, so equal places in them do not remove each other; rows without doc_id come first.
    ``width`` must be even.  Other columns are ignored.
    """
    block = width // 2
    schema = "bucket int, chunk int, keys binary"
    keyed = docs.select(F.col("doc_id").cast("long"), document_key().alias("doc"), F.col("text").cast("string"))
    size = keyed.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    chunks = size // chunk_bytes + 1
    buckets = chunks
    cuts = keyed.approxQuantile("doc", [i / chunks for i in range(1, chunks)], 0.25 / chunks) if chunks > 1 else []
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        keyed = keyed.withColumn("_place", F.col("doc").cast("double"))
        keyed = Bucketizer(splits=splits, inputCol="_place", outputCol="_chunk").transform(keyed)
    else:
        keyed = keyed.withColumn("_chunk", F.lit(0))
    texts = keyed.select(F.col("_chunk").cast("int").alias("chunk"), "doc_id", "doc", "text")

    def probe(table: pa.Table) -> pa.Table:
        words, firsts = word_hashes(table["text"])
        keys, anchor = _anchors(words, firsts, block, buckets)
        inside = inside_rows(firsts, block)
        keys = np.unique(keys[inside] | anchor[inside])
        keys = keys[np.append(keys[1:] & ~1 != keys[:-1] & ~1, True)] if len(keys) else keys
        return _by_bucket(table["chunk"][0].as_py(), keys >> 32, keys.astype(np.uint32))

    def match(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(k, dtype=np.uint32) for k in table["keys"].to_pylist()]
        every = np.sort(np.concatenate(rows))
        shared = _repeated(every >> 1)
        hits = np.intersect1d(shared, every[every & 1 == 1] >> 1)
        found = [(own[_within(own >> 1, hits)] & ~np.uint32(1)).tobytes() for own in rows]
        return table.set_column(2, "keys", pa.array(found, pa.binary()))

    def passages(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return window_hashes(words, width, 1), window_hashes(words, block, 2)

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        words, firsts = word_hashes(table["text"])
        keys, anchor = _anchors(words, firsts, block, buckets)
        inside = inside_rows(firsts, block)
        own = np.intersect1d(_repeated(np.sort(keys[inside])), keys[inside & anchor])
        hit = inside & (_within(keys, own) | _within(keys.astype(np.uint64), _answers(hits, np.uint32, 32)))
        hashes, spread = passages(words)
        total = np.concatenate(([0], np.cumsum(hit)))
        near = total[width - block + 1 :][: len(hashes)] > total[: len(hashes)]
        chosen = np.flatnonzero(near & inside_rows(firsts, width))
        bucket = (spread[chosen] % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((hashes[chosen], bucket))
        bucket, found = bucket[order], hashes[chosen][order]
        new = np.append(True, (found[1:] != found[:-1]) | (bucket[1:] != bucket[:-1])) if len(found) else slice(None)
        return _by_bucket(table["chunk"][0].as_py(), bucket[new], found[new])

    def later(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        rows = [np.frombuffer(k, dtype=np.uint64) for k in table["keys"].to_pylist()]
        every = np.concatenate(rows)
        order = np.argsort(every, kind="stable")  # equal keys stay in the order of their chunks
        repeat = np.zeros(len(every), dtype=bool)
        repeat[order[1:]] = every[order[1:]] == every[order[:-1]]
        ends = np.cumsum([len(r) for r in rows])
        found = [own[repeat[end - len(own) : end]].tobytes() for own, end in zip(rows, ends, strict=True)]
        return table.set_column(2, "keys", pa.array(found, pa.binary()))

    def remove(table: pa.Table, earlier: pa.Table) -> pa.Table:
        words, firsts = word_hashes(table["text"])
        hashes, _ = passages(words)
        n, per_row = len(hashes), np.diff(firsts)
        start = (np.arange(len(words)) - np.repeat(firsts[:-1], per_row))[:n]
        docs_in_order = np.unique(table["doc"].to_numpy(), return_inverse=True)[1]
        place = np.repeat(docs_in_order, per_row)[:n] << 40 | start
        inside = np.flatnonzero(inside_rows(firsts, width))
        order = inside[np.lexsort((place[inside], hashes[inside]))]
        ordered = hashes[order]
        head = np.append(True, ordered[1:] != ordered[:-1]) if len(order) else np.zeros(0, dtype=bool)
        first_place = place[order[head]][np.cumsum(head) - 1]
        gone = order[(place[order] > first_place) | _within(ordered, _answers(earlier, np.uint64, 0))]
        change = np.zeros(len(words) + 1, dtype=np.int64)
        change[gone] += 1
        np.subtract.at(change, gone + width, 1)
        removed = np.cumsum(change)[:-1] > 0
        texts, counts, repeats = [], [], []
        for text, a, b in zip(table["text"].to_pylist(), firsts, firsts[1:], strict=False):
            own, split = removed[a:b], (text or "").encode().split()
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            counts.append(int(own.sum()))
            texts.append(b" ".join(compress(split, ~own) if edges else split).decode())
            repeats.append([{"start": s, "length": e - s} for s, e in zip(edges[::2], edges[1::2], strict=True)])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(per_row, pa.int64()),
                "n_removed": pa.array(counts, pa.int64()),
                "text": pa.array(texts, pa.string()),
                "repeats": pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
            }
        )

    hits = texts.groupBy("chunk").applyInArrow(probe, schema).groupBy("bucket").applyInArrow(match, schema)
    found = texts.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(extend, schema)
    earlier = found.groupBy("bucket").applyInArrow(later, schema)
    return texts.groupBy("chunk").cogroup(earlier.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string, repeats array<struct<start: long, length: long>>"
    )


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them lie in earlier passages, and a digest of what stays."""
    out = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
