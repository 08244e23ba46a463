"""Near-duplicate documents by MinHash with tensored bands, confirmed on full shingle sets.

A document's shingle set is hashed by two small collections of ``side`` bands each; every pair of one band
from either collection is a table key.  That gives side * side keys from 2 * side bands, so the number of
minhashes grows with the square root of the number of tables.  The lower the similarity asked for, the more
bands there are.

Documents with equal sets are one class from the start.  Documents that share a key and have similar
signatures form families, found by a search that compares each newly reached document only with those
not reached yet.  The links within a family are then decided on the full sets.  Large families are split
into blocks and every pair of blocks is checked, so no task holds more than two blocks of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import document_key
from quayside.llm.words import mix, slices, window_hashes, word_hashes
from quayside.operators.components import bipartite_components
from quayside.session import cut_lineage, read_table

SHINGLE = 5
MIN_PERCENT = 85
RECALL = 0.999  # share of the pairs at exactly the similarity asked for that meet in a table
BAND = 2  # minhashes per band
BLOCK_DOCUMENTS = 20_000
BUCKET_BYTES = 8 << 20
ENTRY_DOCUMENTS = 2_000  # documents whose table entries a task makes at once
_NO_DOCUMENT = -(1 << 63)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a text of fewer words is one shingle, an empty one none."""
    for start, end in slices(texts):
        words, firsts = word_hashes(texts.slice(start, end - start), fold_case=True)
        windows = window_hashes(words, size)
        for a, b in zip(firsts.tolist(), firsts[1:].tolist(), strict=False):
            if b - a >= size:
                yield np.unique(windows[a : b - size + 1])
            else:
                yield window_hashes(words[a:b], b - a, b - a) if b > a else words[:0]


def _bands(min_percent: int) -> int:
    """Bands per collection with which ``RECALL`` of the pairs at ``min_percent`` share a table key."""
    same = (min_percent / 100) ** BAND
    return next(side for side in count(1) if (1 - (1 - same) ** side) ** 2 >= RECALL)


def _sketch(side: int) -> Callable:
    factors = np.random.default_rng(11).integers(1, 1 << 63, (2 * side * BAND, 2), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, minima = [], [], []
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                prints.append([mix(shingles, seed).sum(dtype=np.uint64) for seed in (1, 2)])
                minima.append(np.array([(shingles * a + b).min() for a, b in factors]).tobytes() if len(shingles) else None)
            halves = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(minima, pa.binary())],
                names=["doc", "n", "print1", "print2", "minima"],
            )

    return run


def _entry(side: int) -> np.dtype:
    return np.dtype([("key", "<u8"), ("doc", "<i8"), ("signature", "u1", 2 * side * BAND)])


def _table_keys(side: int, buckets: int) -> Callable:
    """Function over batches of (doc, minima) that deals out one entry per document and table to hash buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ENTRY_DOCUMENTS) for b in batches for i in range(0, len(b), ENTRY_DOCUMENTS)):
            docs = batch.column(0).to_numpy()
            minima = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint64).reshape(len(docs), 2, side, BAND)
            bands = np.zeros(minima.shape[:3], dtype=np.uint64)
            for k in range(BAND):
                bands = mix(bands ^ minima[..., k], k)
            table = np.arange(side * side, dtype=np.uint64).reshape(side, side)
            keys = mix(mix(bands[:, 0, :, None], 3) + bands[:, 1, None, :] + table)
            entries = np.zeros((len(docs), side * side), dtype=_entry(side))
            entries["key"] = keys.reshape(len(docs), -1)
            entries["doc"] = docs[:, None]
            entries["signature"] = mix(minima.reshape(len(docs), 1, 2 * side * BAND)).astype(np.uint8)
            entries = entries.ravel()
            bucket = (entries["key"] >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            borders = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64)).tolist()
            full = [i for i in range(buckets) if borders[i] < borders[i + 1]]
            blobs = [entries[order[borders[i] : borders[i + 1]]].tobytes() for i in full]
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(blobs, pa.binary())], names=["bucket", "entries"])

    return run


def _search(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label of each of ``n`` nodes: the first node of its connected component.

    ``linked(node, others)`` tells which of ``others`` are linked to ``node``.
    """
    labels, waiting = np.arange(n), np.arange(n)
    while len(waiting):
        root, waiting = waiting[0], waiting[1:]
        queue = [root]
        while queue and len(waiting):
            near = linked(queue.pop(), waiting)
            labels[waiting[near]] = root
            queue += waiting[near].tolist()
            waiting = waiting[~near]
    return labels


def _families(side: int, min_percent: int) -> Callable:
    # Of the minhashes outside the shared key, so many agree for all but one in thousands of similar pairs.
    share = min_percent / 100
    free = 2 * side * BAND - 2 * BAND
    least = int(2 * BAND + free * share - 3.3 * (free * share * (1 - share)) ** 0.5)

    def run(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table["entries"].to_pylist()), dtype=_entry(side))
        order = np.argsort(entries["key"], kind="stable")
        keys = entries["key"][order]
        borders = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        several = np.flatnonzero(np.diff(borders) > 1)
        links: list[np.ndarray] = []
        for a, b in zip(borders[several].tolist(), borders[several + 1].tolist(), strict=True):
            own = entries[order[a:b]]
            own = own[np.argsort(own["doc"])]
            signatures = own["signature"]
            labels = _search(len(own), lambda i, rest, s=signatures: (s[rest] == s[i]).sum(axis=1) >= least)
            moved = labels != np.arange(len(own))
            links.append(np.stack([own["doc"][moved], own["doc"][labels[moved]]], axis=1))
        links = np.unique(np.concatenate(links), axis=0) if links else np.zeros((0, 2), dtype=np.int64)
        return pa.table({"doc": pa.array(links[:, 0]), "hub": pa.array(links[:, 1])})

    return run


def _confirm(min_percent: int) -> Callable:
    """Function over the texts of a family (or two blocks of it) that links documents with similar full sets."""

    def run(table: pa.Table) -> pa.Table:
        table = table.filter(pc.greater(pc.binary_length(table["text"]), 0)).sort_by("doc")
        sets = list(shingle_sets(table["text"].combine_chunks()))
        filled = [i for i, s in enumerate(sets) if len(s)]  # a document may also have rows without words
        docs, sets = table["doc"].to_numpy()[filled], [sets[i] for i in filled]
        sizes = np.array([len(s) for s in sets])
        ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        marked = np.zeros(int(ids.max(initial=0)) + 1, dtype=bool)
        own = [ids[e - n : e] for e, n in zip(ends, sizes, strict=True)]
        held: dict[str, np.ndarray] = {"rest": np.zeros(0, dtype=np.int64)}

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            if len(held["rest"]) != len(rest):  # the waiting documents only ever become fewer
                held.update(rest=rest, ids=np.concatenate([own[r] for r in rest]), starts=np.concatenate(([0], np.cumsum(sizes[rest])[:-1])))
            marked[own[i]] = True
            common = np.add.reduceat(marked[held["ids"]], held["starts"], dtype=np.int64)
            marked[own[i]] = False
            return (100 * common >= min_percent * (sizes[i] + sizes[rest] - common)) | (docs[rest] == docs[i])

        labels = _search(len(docs), linked)
        moved = labels != np.arange(len(docs))
        return pa.table({"doc": pa.array(docs[moved]), "hub": pa.array(docs[labels[moved]])})

    return run


def _components(links: DataFrame) -> DataFrame:
    """(doc, component) of every document in ``links`` (doc, hub): the smallest document it is connected with."""
    both = links.union(links.select(F.col("hub"), F.col("hub"))).distinct()
    return bipartite_components(both, "doc", "hub")


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``min_percent`` or more.

    Words are runs of characters other than ASCII white space, A-Z in lower case.  A text of one to four
    words is one shingle; a null or empty text has none and is linked with nothing.  Returns, for each row
    of ``docs``, doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept (true
    for that document).  Rows that share a doc_id are one document with several texts.  Rows without doc_id
    count as one document before all others, with a null component_id.  Other columns are ignored.
    """
    side = _bands(min_percent)
    keyed = docs.select(document_key().alias("doc"), F.col("text").cast("string"))
    sketches = cut_lineage(keyed.mapInArrow(_sketch(side), "doc long, n long, print1 long, print2 long, minima binary"), "sketches")
    filled, same = sketches.where("n > 0"), ["n", "print1", "print2"]
    classes = cut_lineage(filled.groupBy(*same).agg(F.min("doc").alias("hub")), "set_classes")
    members = filled.join(classes, same)
    copies = members.where("doc <> hub").select("doc", "hub")

    # Of documents with equal sets, the first one stands for all in the search.
    size = classes.count() * side * side * _entry(side).itemsize
    heads = members.where("doc = hub").select("doc", "minima")
    entries = heads.mapInArrow(_table_keys(side, size // BUCKET_BYTES + 1), "bucket int, entries binary")
    similar = entries.groupBy("bucket").applyInArrow(_families(side, min_percent), "doc long, hub long")
    families = cut_lineage(_components(similar), "families")

    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / block_documents).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = families.join(blocks, "component").select("doc", "component", block.alias("block"), others)
    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    # The families grow with the corpus, so they are never broadcast, and the plan is the same at every size.
    texts = keyed.join(dealt.select("doc", "component", *pair).hint("merge"), "doc")
    confirmed = texts.groupBy("component", "low", "high").applyInArrow(_confirm(min_percent), "doc long, hub long")

    components = _components(confirmed.union(copies))
    component = F.coalesce("component", "doc")
    return sketches.join(components, "doc", "left").select(
        F.nullif("doc", F.lit(_NO_DOCUMENT)).alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.nullif(component, F.lit(_NO_DOCUMENT)).alias("component_id"),
        (component == F.col("doc")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group of near duplicates is kept."""
    dropped = near_duplicates(docs, min_percent).where("not kept").select(document_key().alias("_doc")).distinct()
    return docs.withColumn("_doc", document_key()).join(dropped, "_doc", "left_anti").drop("_doc")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
