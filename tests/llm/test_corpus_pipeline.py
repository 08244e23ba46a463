import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.session import cut_lineage, read_table


def test_near_copies_from_80_percent_on_are_dropped(spark, tmp_path):
    words = lambda start, n: " ".join(map(str, range(start, start + n)))
    texts = [f"{words(0, 86)} {words(1000, 9)}", f"{words(0, 86)} {words(2000, 9)}"]  # 82 of 100 shingles are common
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'s' as source")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()] == [0]


def test_columns_of_any_name_pass_through(spark, small_dir):
    names = ["personal_data", "kept", "n_words", "_doc", "clean_text", "n_lines", "_document", "Text_", "a.b"]
    docs = read_table(spark, small_dir, "documents").where("doc_id < 60")
    docs = docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, small_dir), "stage")
    rows = docs.collect()
    assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_stages_hand_documents_on(spark, small_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = read_table(spark, small_dir, "documents")
    columns, counts = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, small_dir), "stage")
        assert docs.dtypes == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert pieces.select("doc_id").distinct().count() == counts[-1]
