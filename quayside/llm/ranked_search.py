"""The best-matching documents of every search item, found by walking two hierarchies at once.

Items and documents are points with a coordinate per term: an item has the term's weight, a document the
term's saturated frequency, and their product is the score.  Both are arranged in trees by shared terms,
and a node holds the largest value of each coordinate below it.  The product of two nodes bounds all scores
between them, so when it is below the score that every item of the one node has to beat, the whole batch of
pairs is left out without missing a result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import cut_lineage, read_table

RESULTS = 50
ITEM_BYTES = 1 << 20  # items searched for in one pass over the documents
ITEM_LEAF = 4
DOCUMENT_LEAF = 16
FIRST_PART = 64  # one in so many documents is searched first
MATCHES = "item_id long, rank int, doc_id long, score long"
_PIECE = 1 << 20
_NO_ID = (1 << 63) - 1

# A term is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def count_terms(text: str) -> Counter[bytes]:
    """How often each term occurs in ``text``, as UTF-8; long texts are split piece by piece."""
    data, counts, start = text.encode("utf-8", "replace").translate(_TERM_BYTES), Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


@dataclass
class Node:
    """Rows ``low`` to ``high`` of a tree's order, and the largest value that any of them has for each term."""

    low: int
    high: int
    terms: np.ndarray
    largest: np.ndarray
    children: list[Node] = field(default_factory=list)


@dataclass
class Points:
    """Sparse rows, one after the other: ``terms`` and ``values`` between neighbouring ``ends``."""

    terms: np.ndarray
    values: np.ndarray
    ends: np.ndarray

    def take(self, rows: np.ndarray) -> Points:
        sizes = np.diff(self.ends)[rows]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        places = np.repeat(self.ends[rows] - ends[:-1], sizes) + np.arange(ends[-1])
        return Points(self.terms[places], self.values[places], ends)


def build_tree(points: Points, leaf: int, width: int) -> tuple[Node, np.ndarray]:
    """A tree over ``points`` whose nodes are halved so that rows with terms in common stay together.

    Returns the root and the order of rows that makes every node a range.
    """
    order = np.arange(len(points.ends) - 1)

    def common_first(own: Points, n: int) -> np.ndarray:
        """Rows by how much more they share with those that hold a telling term than with those that don't."""
        row = np.repeat(np.arange(n), np.diff(own.ends))
        held = np.bincount(own.terms, minlength=width)
        has = np.zeros(n, dtype=bool)
        has[row[own.terms == np.argmin(np.abs(held - n / 2))]] = True
        with_term = np.bincount(own.terms[has[row]], minlength=width)
        pull = with_term / max(1, has.sum()) - (held - with_term) / max(1, n - has.sum())
        return np.argsort(-np.bincount(row, pull[own.terms], n), kind="stable")

    def grow(low: int, high: int) -> Node:
        own = points.take(order[low:high])
        largest = np.zeros(width)
        np.maximum.at(largest, own.terms, own.values)
        terms = np.flatnonzero(largest)
        node = Node(low, high, terms, largest[terms])
        if high - low > leaf:
            order[low:high] = order[low:high][common_first(own, high - low)]
            middle = (low + high) // 2
            node.children = [grow(low, middle), grow(middle, high)]
        return node

    return grow(0, len(order)), order


class Search:
    """The best ``k`` documents of each item, over all batches of documents seen so far.

    ``least`` holds a score per item that its k-th best document is known to reach.
    """

    def __init__(self, items: Points, k: int, width: int, least: np.ndarray):
        self.k, self.width = k, width
        self.root, self.order = build_tree(items, ITEM_LEAF, width)
        self.items = items.take(self.order)
        self.least = np.maximum(least[self.order], 1)
        self.found = np.zeros((3, 0), dtype=np.int64)  # item, score, doc_id
        self.waiting: list[np.ndarray] = []
        self.scored = 0  # pairs of an item and a document that no bound has ruled out

    def _merge(self) -> None:
        item, score, doc = found = np.hstack([self.found, *self.waiting])
        found = found[:, np.lexsort((doc, -score, item))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found, self.waiting = found[:, rank < self.k], []
        last = found[:, rank == self.k - 1]
        self.least[last[0]] = np.maximum(self.least[last[0]], last[1])

    def add(self, ids: np.ndarray, documents: Points) -> None:
        """Search a batch of documents."""
        root, order = build_tree(documents, DOCUMENT_LEAF, self.width)
        ids, documents = ids[order], documents.take(order)
        row = np.zeros(self.width)

        def visit(node: Node, against: list[Node]) -> None:
            row[node.terms] = node.largest
            alive, leaves = [], []
            while against:
                bounds = np.add.reduceat(
                    row[np.concatenate([a.terms for a in against])] * np.concatenate([a.largest for a in against]),
                    np.concatenate(([0], np.cumsum([len(a.terms) for a in against])[:-1])),
                )
                passed = [a for a, b in zip(against, bounds, strict=True) if b >= self.least[a.low : a.high].min()]
                leaves += [a for a in passed if not a.children]
                below = [c for a in passed for c in a.children]
                # Inner nodes go down one level with the documents; at their leaves, all the way.
                alive, against = (below, []) if node.children else ([], below)
            row[node.terms] = 0
            if not node.children:
                self._score(ids, documents, node, leaves)
            elif alive or leaves:
                for child in node.children:
                    visit(child, alive + leaves)

        visit(root, [self.root])
        self._merge()

    def _score(self, ids: np.ndarray, documents: Points, node: Node, leaves: list[Node]) -> None:
        """Exact scores between the documents of one leaf and the items of others; doubles hold them exactly."""
        if not leaves:
            return
        own = documents.take(np.arange(node.low, node.high))
        values = np.zeros((node.high - node.low, self.width))
        values[np.repeat(np.arange(len(values)), np.diff(own.ends)), own.terms] = own.values
        rows = np.concatenate([np.arange(a.low, a.high) for a in leaves])
        items = self.items.take(rows)
        scores = np.add.reduceat(values[:, items.terms] * items.values, items.ends[:-1], axis=1).astype(np.int64)
        self.scored += scores.size
        doc, item = np.nonzero(scores >= self.least[rows])
        if len(doc):
            self.waiting.append(np.stack([rows[item], scores[doc, item], ids[node.low + doc]]))
            if sum(w.shape[1] for w in self.waiting) > 20_000:
                self._merge()

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item (as given), score and doc_id."""
        return self.order[self.found[0]], self.found[1], self.found[2]


def _postings(places: dict[bytes, int]):
    """Function over batches of (doc_id, text): number of terms, and places and counts of the terms searched for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                totals, terms, counts = [], [], []
                for text in part.column(1):
                    found = count_terms(text.as_py() or "")
                    totals.append(found.total())
                    shared = [(places[t], n) for t, n in found.items() if t in places]
                    terms.append([t for t, _ in shared])
                    counts.append([n for _, n in shared])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(totals, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                    names=["doc_id", "n", "terms", "counts"],
                )

    return run


def _searcher(spark: SparkSession, items: Points, width: int, k: int, total: int, length: int, least: np.ndarray):
    """Function over batches of postings that returns each item's best documents among them."""
    shared = spark.sparkContext.broadcast((items, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, least = shared.value
        search = Search(items, k, width, least)
        for batch in batches:
            for low in range(0, len(batch), 4096):
                part = batch.slice(low, 4096)
                ids, n = part.column(0).to_numpy(), part.column(1).to_pylist()
                lists = part.column(2)
                ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
                counts = part.column(3).flatten().to_numpy()
                norm = np.array([50 + 50 * own * total // length for own in n], dtype=np.int64)
                values = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(norm, np.diff(ends)))
                search.add(ids, Points(lists.flatten().to_numpy(), values.astype(np.float64), ends))
        item, score, doc = search.results()
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc), pa.array(score)], names=["item", "doc_id", "score"])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(texts: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """Ranked documents for a block of items, given by their terms."""
    spark = texts.sparkSession
    names = sorted(set().union(*items.values()))
    places = {t: i for i, t in enumerate(names)}
    postings = texts.mapInArrow(_postings(places), "doc_id long, n long, terms array<int>, counts array<long>")
    postings = cut_lineage(postings.where("n > 0"), "postings")
    total, length = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(names), dtype=np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held.tolist()]

    # Terms that nearly all documents hold weigh nothing, and neither do items without others.
    telling = {i: sorted(places[t] for t in own if weights[places[t]] > 0) for i, own in items.items()}
    keys = [i for i, own in telling.items() if own]
    if not keys:
        return spark.createDataFrame([], MATCHES)
    terms = [telling[i] for i in keys]
    flat = np.array([t for own in terms for t in own], dtype=np.int64)
    points = Points(flat, np.array(weights, dtype=np.float64)[flat], np.concatenate(([0], np.cumsum([len(own) for own in terms]))))
    search = lambda rows, least: rows.where(F.size("terms") > 0).mapInArrow(
        _searcher(spark, points, len(names), k, total, length, least), "item int, doc_id long, score long"
    )
    # The k-th best score among some documents is a bound for all, so that tasks return few rows beyond the best.
    first = postings.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_PART)) == 0)
    least = np.zeros(len(keys), dtype=np.int64)
    for row in _ranked(search(first, least), k).where(F.col("rank") == k).collect():
        least[row["item"]] = row["score"]
    best = _ranked(search(postings, least), k)
    named = spark.createDataFrame(list(enumerate(keys)), "item int, item_id long")
    return best.join(F.broadcast(named), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``k`` best-matching rows of ``docs`` (doc_id, text) for each item (item_id, text).

    A document's score is the sum over an item's distinct terms of the term's weight, which falls with the
    number of documents holding it, times its frequency in the document, which saturates and counts for less
    in long documents.  All are whole numbers.  Returns item_id, rank (from 1), doc_id and score, above 0
    only; equal scores rank by doc_id, and rows without doc_id come after the others.

    Null texts have no terms.  Rows that share an item_id are one item with the terms of all; rows without
    item_id are left out.  Repeated documents are ranked one by one, other columns are ignored.  Items are
    searched for in blocks of about ``item_bytes`` of text, with a pass over the documents for each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    wanted = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // item_bytes + 1
    results = []
    for block in range(blocks):
        terms: dict[int, set[bytes]] = {}
        for row in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(row["item_id"], set()).update(count_terms(row["text"]))
        terms = {i: t for i, t in sorted(terms.items()) if t}
        if terms:
            results.append(cut_lineage(_search_block(texts, terms, k), "ranked"))
    out = spark.createDataFrame([], MATCHES)
    for found in results:
        out = out.unionByName(found)
    return out


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best-matching documents of every benchmark item, searched among all documents."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
