"""Language of a text by rank-order profiles of its most frequent letter n-grams.

A language's profile lists its most frequent n-grams in order.  A text gets the language whose profile
is closest to the text's own list, summing for each n-gram how far its place is off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.frames import in_training_part, replace_columns
from quayside.session import read_table

PROFILE = 400
TRAINING_DOCUMENTS = 20_000
UNKNOWN = "und"
_OTHERS = regex.compile(r"\P{L}+")


def ngrams(text: str | None) -> np.ndarray:
    """Codes of all runs of one to three characters, with other characters than letters as one space."""
    letters = np.frombuffer(f" {_OTHERS.sub(' ', text or '').strip().lower()} ".encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    if len(letters) < 3:
        return letters[:0]
    two = letters[:-1] << 21 | letters[1:]
    return np.concatenate((letters[letters != 32], two, two[:-1] << 21 | letters[2:]))


def most_frequent(codes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` most frequent codes, most frequent first, ties to the smaller code."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:n]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist())
        texts = batch.column(1).to_pylist()
        for low in range(0, len(texts), 500):
            for lang in np.unique(langs[low : low + 500]):
                own = [ngrams(texts[i]) for i in low + np.flatnonzero(langs[low : low + 500] == lang)]
                codes, counts = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], names=["lang", "code", "n"]
                )


def learn_profiles(labelled: DataFrame, size: int = PROFILE, max_documents: int = TRAINING_DOCUMENTS) -> dict[str, list[int]]:
    """The profile of each ``lang`` in ``labelled`` (doc_id, text, lang).

    Above ``max_documents`` rows, about so many are used, chosen by a hash of doc_id.  Rows without text or
    language are ignored.
    """
    usable = labelled.where("text is not null and lang is not null")
    share = min(1.0, max_documents / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = chosen.select("lang", "text").mapInArrow(_count, "lang string, code long, n long")
    counts = counts.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """``docs`` with lang_pred and score, replacing columns of these names.

    lang_pred is the language with the closest profile, ties to the first in alphabetical order; score is 1 for
    equal lists and 0 for lists without a common n-gram.  Texts that are null or without letters get
    ``und`` and score 0, and so do all texts if there are no profiles.
    """
    langs = sorted(profiles)
    codes = np.unique([c for own in profiles.values() for c in own]).astype(np.int64)
    places = np.full((len(codes) + 1, len(langs)), 1 << 30, dtype=np.int64)
    for column, lang in enumerate(langs):
        places[np.searchsorted(codes, profiles[lang]), column] = np.arange(len(profiles[lang]))

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for text in texts:
            own = most_frequent(ngrams(text.as_py()), size)
            if not len(own) or not langs:
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.searchsorted(codes, own)
            at[codes[np.minimum(at, len(codes) - 1)] != own] = len(codes)
            off = np.minimum(np.abs(places[at] - np.arange(len(own))[:, None]), size).sum(axis=0)
            found.append(langs[int(off.argmin())])
            scores.append(1 - float(off.min()) / (size * len(own)))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    predicted = docs.withColumn("_language", predict(F.col("text").cast("string")))
    return replace_columns(predicted, {"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learnt from the training part."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.where(in_training_part()))
    held_out = (~in_training_part()).alias("held_out")
    return identify_language(docs.select("doc_id", held_out, "text"), profiles).drop("text")
