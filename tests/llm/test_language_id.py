import random

from quayside.llm.frames import in_training_part
from quayside.llm.language_id import document_languages, identify_language, learn_profiles
from quayside.session import read_table

WORDS = {"aa": ["tala", "kani", "mola", "sata"], "bb": ["grop", "klurf", "trep", "sklon"], "cc": ["éàu", "leçon", "ùbe", "dêt"]}


def sample(rng, lang, n):
    return " ".join("".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(1, 2))) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    labelled = spark.createDataFrame([(i, sample(rng, lang, 50), lang) for i, lang in enumerate(list(WORDS) * 20)] + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string")
    profiles = learn_profiles(labelled)
    assert sorted(profiles) == sorted(WORDS)
    rows = [(i, sample(rng, lang, 20).upper(), lang) for i, lang in enumerate(list(WORDS) * 20)]
    rows += [(100, None, "und"), (101, "", "und"), (102, "12 !?", "und"), (103, "tala, " * 50_000, "aa")]
    out = identify_language(spark.createDataFrame(rows, "doc_id long, text string, score string"), profiles).collect()
    assert [r.lang_pred for r in sorted(out, key=lambda r: r.doc_id)] == [lang for _, _, lang in rows]
    assert all(0 <= r.score <= 1 for r in out)


def test_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_language(docs, learn_profiles(docs)).collect()] == ["und"]


def test_held_out_accuracy_on_documents(spark, sf_dir):
    truth = read_table(spark, sf_dir, "documents").where(~in_training_part()).where("lang is not null and length(text) > 100").select("doc_id", "lang")
    joined = document_languages(spark, sf_dir).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in joined) > 0.97 * len(joined) > 0
