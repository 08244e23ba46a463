"""Removal of lines that other documents already hold.

Lines are exploded and hashed in the tasks that read the texts, documents are counted per hash with a
map-side combine, and only keys found in several documents meet the documents again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import document_key, replace_columns
from quayside.session import cut_lineage, read_table

MIN_LENGTH = 10


def line_key(line: bytes, min_length: int) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z in lower case; none if it is short."""
    line = line.strip().lower()
    if len(line) < min_length or (len(line) < 4 * min_length and len(line.decode()) < min_length):
        return None
    return xxhash.xxh3_128_digest(line)


def _keys(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = {line_key(line, min_length) for line in (text or "").encode().split(b"\n")} - {None}
                docs += [doc] * len(own)
                keys += own
            halves = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1])], names=["doc", "high", "low"]
            )

    return run


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with every line removed from ``text`` that a document of smaller doc_id also holds.

    Lines are compared without outer white space and without regard to A-Z case; lines shorter than
    ``min_length`` characters always stay.  A line repeated only within one document stays.  Adds
    n_lines (before) and n_dropped, replacing columns of these names; all other columns are kept.  A
    null text is one empty line and becomes an empty text.  Rows that share a doc_id are one document,
    and rows without doc_id are one document that comes before all others.
    """
    keyed = docs.select(document_key().alias("doc"), F.col("text").cast("string"))
    lines = cut_lineage(keyed.mapInArrow(_keys(min_length), "doc long, high long, low long"), "line_keys")
    shared = lines.groupBy("high", "low").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    # Written first, so that the join below can split a line that a large part of all documents hold.
    shared = cut_lineage(shared.where("first < last").drop("last"), "shared_lines")
    later = lines.join(shared, ["high", "low"]).where("doc > first")
    drops = later.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set(F.struct("high", "low")).alias("_drop"))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def rebuild(texts: pa.Array, drop: pa.Array) -> pa.Array:
        kept, totals, dropped = [], [], []
        for text, keys in zip(texts.to_pylist(), drop.to_pylist(), strict=True):
            before = (text or "").encode().split(b"\n")
            after = before
            if keys:
                gone = {np.array([k["high"], k["low"]], dtype=np.int64).tobytes() for k in keys}
                after = [line for line in before if line_key(line, min_length) not in gone]
            kept.append(b"\n".join(after).decode())
            totals.append(len(before))
            dropped.append(len(before) - len(after))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
            names=["text", "n_lines", "n_dropped"],
        )

    joined = docs.withColumn("_doc", document_key()).join(drops, "_doc", "left").drop("_doc")
    rebuilt = joined.withColumn("_new", rebuild(F.col("text").cast("string"), F.col("_drop")))
    new = {name: F.col(f"_new.{name}") for name in ("text", "n_lines", "n_dropped")}
    return replace_columns(rebuilt, new).drop("_new", "_drop")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them an earlier document holds, and a digest of what stays."""
    out = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
