"""Toxic documents and the sentences that make them so, learnt from labels of whole documents.

Only documents are labelled, so a document is a bag of sentences that is toxic if any of its sentences is.
Sentence scores come from a logistic model over words and word beginnings and are combined by noisy-or,
1 - (1 - p1)(1 - p2)..., which is fitted to the document labels and then points at the sentences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import in_training_part, replace_columns
from quayside.session import cut_lineage, read_table

TRAINING_DOCUMENTS = 20_000
FEATURES = 2_000
MIN_DOCUMENTS = 4
BEGINNINGS = (4, 5, 6)
_KNOWN_WORDS = 1_000_000
_SENTENCE = regex.compile(r"[^.!?\n]+[.!?\n]*")
_LETTERS = regex.compile(r"[^\p{L}\p{N}]+")


def word_features(word: str) -> set[str]:
    """The word in lower case without punctuation, and its beginnings, marked by a star."""
    word = _LETTERS.sub("", word).lower()
    return {word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)} if word else set()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 1000):
            part = batch.slice(low, 1000)
            counts = Counter(), Counter()
            for toxic, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                counts[toxic].update(set().union(*map(word_features, set(text.split()))))
            names = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([c[f] for f in names], pa.int64()) for c in counts)], names=["feature", "clean", "toxic"]
            )


class SentenceScorer:
    """Finds the sentences of a text that hold known features, and scores them."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._known: dict[str, tuple[str, ...]] = {}

    def features(self, word: str) -> tuple[str, ...]:
        found = self._known.get(word)
        if found is None:
            if len(self._known) > _KNOWN_WORDS:
                self._known.clear()
            found = self._known[word] = tuple(sorted(word_features(word) & self.weights.keys()))
        return found

    def sentences(self, text: str) -> list[tuple[int, int, set[str]]]:
        """(start, end, features) of each sentence that has any."""
        if not any(map(self.features, set(text.split()))):
            return []
        out = []
        for sentence in _SENTENCE.finditer(text):
            found = set().union(*map(self.features, sentence[0].split()))
            if found:
                out.append((*sentence.span(), found))
        return out

    def scores(self, text: str) -> list[tuple[int, int, float]]:
        return [(a, b, float(1 / (1 + np.exp(-self.bias - sum(self.weights[f] for f in found))))) for a, b, found in self.sentences(text)]


def _fit(bags: list[tuple[int, list[list[int]]]], n: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the likelihood of the document labels under noisy-or."""
    labels = np.array([toxic for toxic, _ in bags], dtype=np.float64)
    sentences = [(doc, s) for doc, (_, own) in enumerate(bags) for s in own]
    doc = np.array([d for d, _ in sentences], dtype=np.int64)
    feature = np.array([f for _, s in sentences for f in s], dtype=np.int64)
    sentence = np.repeat(np.arange(len(sentences)), [len(s) for _, s in sentences])
    weights, step1, step2 = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    weights[n] = -1.0
    for step in range(1, steps + 1):
        z = np.bincount(sentence, weights[feature], len(sentences)) + weights[n]
        none = np.bincount(doc, np.logaddexp(0, z), len(bags))  # -log of the chance that no sentence is toxic
        pull = (1 - labels) - labels / np.expm1(np.maximum(none, 1e-6))
        slope = pull[doc] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, slope[sentence], n), slope.sum()) / len(bags) + 1e-4 * weights
        step1, step2 = 0.9 * step1 + 0.1 * gradient, 0.99 * step2 + 0.01 * gradient**2
        weights -= 0.1 * (step1 / (1 - 0.9**step)) / (np.sqrt(step2 / (1 - 0.99**step)) + 1e-8)
    return weights[:n], float(weights[n])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS, max_features: int = FEATURES
) -> SentenceScorer:
    """Fit the sentence model to the texts of ``docs`` (doc_id, text) and their ``labels`` (doc_id, toxic 0 or 1).

    Of more than ``max_documents`` labels, about so many are used, chosen by a hash of doc_id before any text
    is read.  Features are the ``max_features`` that speak most clearly for a toxic document.  Documents
    without text or label are ignored.
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, max_documents / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.where("text is not null").select("doc_id", "text")
    chosen = cut_lineage(texts.join(F.broadcast(sample), "doc_id"), "toxicity_sample")
    totals = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    counts = chosen.select("toxic", "text").mapInArrow(_count, "feature string, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rate = lambda label, column: (F.col(column) + 0.5) / (totals.get(label, 0) + 1)
    gain = F.col("toxic") * F.log(rate(1, "toxic") / rate(0, "clean"))
    best = counts.where((F.col("toxic") >= MIN_DOCUMENTS) & (rate(1, "toxic") > 3 * rate(0, "clean"))).orderBy(F.desc(gain), "feature").limit(max_features)
    names = sorted(r["feature"] for r in best.select("feature").collect())
    finder = SentenceScorer(dict.fromkeys(names, 0.0), 0.0)
    place = {f: i for i, f in enumerate(names)}

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            found = [(toxic, [[place[f] for f in s] for _, _, s in finder.sentences(text)]) for toxic, text in rows]
            found = [x for x in found if x[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.int32()), pa.array([x[1] for x in found], pa.list_(pa.list_(pa.int32())))], names=["toxic", "bag"]
            )

    rows = chosen.select("toxic", "text").mapInArrow(bags, "toxic int, bag array<array<int>>").collect() if names else []
    if not rows:
        return SentenceScorer({}, 0.0)
    weights, bias = _fit(sorted((r["toxic"], [list(s) for s in r["bag"]]) for r in rows), len(names))
    return SentenceScorer(dict(zip(names, weights.tolist(), strict=True)), bias)


def score_toxicity(docs: DataFrame, model: SentenceScorer) -> DataFrame:
    """``docs`` with score, predicted (1 from a score of 0.5) and toxic_sentences, replacing columns of these names.

    toxic_sentences lists (start, end, score) of the sentences scored 0.5 or more, in characters.  Texts
    that are null, empty or without any known feature score 0.
    """

    @F.arrow_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def score(texts: pa.Array) -> pa.Array:
        totals, found = [], []
        for text in texts:
            own = model.scores(text.as_py() or "")
            totals.append(1 - float(np.prod([1 - p for _, _, p in own])))
            found.append([{"start": a, "end": b, "score": p} for a, b, p in own if p >= 0.5])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(totals, pa.float64()), pa.array(found, kind)], names=["score", "sentences"])

    scored = docs.withColumn("_toxicity", score(F.col("text").cast("string")))
    new = {
        "score": F.col("_toxicity.score"),
        "predicted": (F.col("_toxicity.score") >= 0.5).cast("int"),
        "toxic_sentences": F.col("_toxicity.sentences"),
    }
    return replace_columns(scored, new).drop("_toxicity")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of the training part."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(in_training_part()).select("doc_id", "toxic")
    model = learn_toxicity(docs, labels)
    return score_toxicity(docs.select("doc_id", (~in_training_part()).alias("held_out"), "text"), model).drop("text")
