"""Packing of tokenised documents into training sequences of fixed capacity.

The plan is made on the histogram of piece lengths, which has at most ``capacity`` rows whatever the
size of the corpus.  Pieces above a third of the capacity can share a sequence with at most one other
such piece, so they are paired greedily: the longest with the longest that still fits.  Shorter pieces
then go, longest first, to the tightest gap that holds them.  All sequences of equal make-up are
planned as one group with a count, and a piece finds its place from its rank among the pieces of its
length; ranks come from per-task counts, so no length is ever gathered in one task.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.word_tokens import WordTokenizer
from quayside.session import cut_lineage, read_table

CAPACITY = 4096
END_OF_DOCUMENT = 1


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Groups of equal sequences, as (number of sequences, ((length, pieces of it per sequence), ...)).

    ``counts`` maps each piece length (1 to ``capacity``) to its number of pieces.
    """
    left = {length: n for length, n in counts.items() if 3 * length > capacity and n}
    large = sorted(left)
    gaps: dict[int, list] = defaultdict(list)  # free room -> groups with that much room
    while large:
        a = large[-1]
        at = bisect_right(large, capacity - a) - 1
        if at >= 0 and large[at] == a and left[a] == 1:
            at -= 1  # a single piece can't be its own partner, but the next smaller one fits too
        b = large[at] if at >= 0 else None
        if b is None:
            n, made = left[a], ((a, 1),)
        elif a == b:
            n, made = left[a] // 2, ((a, 2),)
        else:
            n, made = min(left[a], left[b]), ((a, 1), (b, 1))
        gaps[capacity - sum(length * k for length, k in made)].append((n, made))
        for length, k in made:
            left[length] -= n * k
            if not left[length]:
                large.remove(length)
    rooms = sorted(gaps)
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            fit = room // length
            if at < len(rooms):
                have, made = gaps[room].pop()
                if not gaps[room]:
                    rooms.pop(at)
            else:
                have, made = -(-n // fit), ()
            full = min(have, n // fit)
            parts = [(full, fit)] if full else []
            n -= full * fit
            have -= full
            if have and n:
                parts.append((1, n))
                n, have = 0, have - 1
            for number, k in parts:
                _add(gaps, rooms, room - k * length, (number, (*made, (length, k))))
            if have and made:
                _add(gaps, rooms, room, (have, made))
    return [group for room in sorted(gaps) for group in gaps[room]]


def _add(gaps: dict, rooms: list, room: int, group: tuple) -> None:
    if not gaps[room]:
        insort(rooms, room)
    gaps[room].append(group)


def _places(groups: list, counts: dict[int, int]) -> np.ndarray:
    """One row per (group, length): length << 48 | first rank, first sequence, pieces per sequence, offset."""
    rows, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for number, made in groups:
        offset = 0
        for length, k in made:
            rows.append((length << 48 | ranks[length], sequence, k, offset))
            ranks[length] += number * k
            offset += length * k
        sequence += number
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, task int, rank_in_task long"
)


def _cut(tokenizer: bytes, capacity: int, with_ids: bool):
    """Function over Arrow batches of (doc_id, text) that tokenises documents and cuts them into pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer.shared(tokenizer).encode
        end = np.uint32(END_OF_DOCUMENT).tobytes()
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                rows: list[tuple] = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True):
                    ids += end
                    for piece, low in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[low : low + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc_id, piece, low // 4, length, zlib.crc32(own), own if with_ids else None, task, seen[length]))
                        seen[length] += 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=[x.split()[0] for x in PIECES.split(", ")],
                )

    return run


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its token ids (no special tokens) and an end mark, id 1; a null text counts as empty,
    so it is the end mark alone.  Documents longer than ``capacity`` are cut into full pieces and a
    rest; others stay whole.  Repeated rows are packed once each, and extra columns are ignored.

    Returns a row per piece: doc_id, piece, start (tokens of the document before it), length, ids_crc32
    (over little-endian 32-bit ids), sequence_id, offset (within the sequence, without gaps), and with
    ``with_ids`` also ids (the same little-endian bytes).  No documents give no rows.
    """
    with open(tokenizer_file, "rb") as file:
        tokenizer = file.read()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = cut_lineage(texts.mapInArrow(_cut(tokenizer, capacity, with_ids), PIECES), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity), counts)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            own = places[np.searchsorted(places[:, 0], length << 48 | rank, side="right") - 1]
            index = (length << 48 | rank) - own[:, 0]
            out = [batch.column(c) for c in columns]
            out += [pa.array(own[:, 1] + index // own[:, 2]), pa.array(own[:, 3] + index % own[:, 2] * length)]
            yield pa.RecordBatch.from_arrays(out, names=[*columns, "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "task"]).select(*columns, (F.col("before") + F.col("rank_in_task")).alias("rank"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return ranked.mapInArrow(place, schema + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), file)
