"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it has kept.  All stages but the last return documents
with the same columns; ``run`` writes each result as Parquet in the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.line_quality import judge_quality
from quayside.llm.near_dedup import without_near_duplicates
from quayside.llm.packing import pack_documents
from quayside.llm.personal_data import redact_personal_data
from quayside.session import cut_lineage, read_table


def _changed(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows and texts that ``change`` leaves of ``docs``, with all other columns as they were.

    ``n_chars`` follows the text.  The other columns travel in a struct, so their names can't clash with
    those that an operator adds.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_document")
    rows = change(docs.select("doc_id", "text", "source", others))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[new.get(c, F.col("_document").getField(c)).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and their host's boilerplate from the others."""
    return _changed(docs, lambda rows: judge_quality(rows).where("kept").withColumn("text", F.col("clean_text")))


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds."""
    return _changed(docs, drop_repeated_lines)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, linked from a similarity of 80 percent."""
    return _changed(docs, lambda rows: without_near_duplicates(rows, min_percent=80))


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _changed(docs, redact_personal_data)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_lines_seen_before),
    ("near dedup", keep_one_of_near_duplicates),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces with their token ids."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
