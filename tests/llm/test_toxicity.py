"""The insults here are made up for the tests."""

import random

from quayside.llm.frames import in_training_part
from quayside.llm.toxicity import document_toxicity, learn_toxicity, score_toxicity
from quayside.session import read_table


def text(rng, bad):
    words = ["sun", "tree", "river", "stone", "cloud", "grass", "bird", "hill"]
    lines = [" ".join(rng.choice(words) for _ in range(8)) + "." for _ in range(rng.randint(2, 8))]
    if bad:
        lines[rng.randrange(len(lines))] = f"You are a {rng.choice(['blorgface', 'snarkling', 'Snarklord'])}!"
    return " ".join(lines)


def test_labels_of_documents_lead_to_sentences(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(900, None, 1), (901, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    new = [(i, text(rng, i % 3 == 0), "s") for i in range(90)] + [(90, None, "s"), (91, "", "s"), (92, "tree " * 100_000, "s")]
    for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string, score string"), model).collect():
        bad = r.doc_id < 90 and r.doc_id % 3 == 0
        assert r.predicted == int(bad) and (r.score >= 0.5) == bad and 0 <= r.score <= 1
        assert [r.text[s.start : s.end].strip()[:9] for s in r.toxic_sentences] == ["You are a"] * bad


def test_no_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert score_toxicity(spark.createDataFrame([(1, "a")], "doc_id long, text string"), learn_toxicity(empty, empty)).first().score == 0


def test_held_out_documents(spark, sf_dir):
    labels = read_table(spark, sf_dir, "labels").where(~in_training_part()).select("doc_id", "toxic")
    rows = document_toxicity(spark, sf_dir).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) > 0.9 * len(rows) > 0
