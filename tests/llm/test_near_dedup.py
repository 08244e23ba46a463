import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.near_dedup import BAND, _table_keys, near_duplicates, without_near_duplicates


def brute_force(rows, percent=85):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    low = -(1 << 63)
    sets = [(low if d is None else d, shingles(t)) for d, t in rows]
    parent = {d: d for d, _ in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            common = len(s & t)
            if s and t and 100 * common >= percent * (len(s) + len(t) - common):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    out = [(None if d == low else d, len(s), None if find(d) == low else find(d), find(d) == d) for d, s in sets]
    return sorted(out, key=repr)


def made_up_rows(rng, families, copies):
    word = lambda: rng.choice("abcdefgh") + str(rng.randint(0, 500))
    rows, doc = [], 0
    for _ in range(families):
        base = [word() for _ in range(rng.randint(1, 300))]
        for _ in range(rng.randint(1, copies)):
            noise = rng.choice([0, 0.002, 0.01, 0.02, 0.05])
            words = [word() if rng.random() < noise else w for w in base]
            text = rng.choice([" ", "\n", "  "]).join(words)
            rows.append((doc, text.upper() if rng.random() < 0.1 else text))
            doc += rng.randint(1, 3)
    ids = [r[0] for r in rows]
    rng.shuffle(ids)
    return [(i, t) for i, (_, t) in zip(ids, rows, strict=True)]


@pytest.mark.parametrize(("seed", "copies", "block"), [(1, 12, 20_000), (2, 60, 25)])
def test_equals_brute_force(spark, seed, copies, block):
    rng = random.Random(seed)
    rows = made_up_rows(rng, 30, copies)
    rows += [(None, rows[0][1]), (None, None), (100_000, None), (100_001, " \n"), (100_002, "Hi there"), (100_003, "hi  THERE")]
    rows += [(rows[5][0], rows[5][1])] * 3 + [(rows[6][0], rows[40][1]), (100_004, "z " * 50_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    out = near_duplicates(docs, block_documents=block)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == brute_force(rows)


def test_finds_pairs_at_exactly_the_similarity_asked_for(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(str(rng.randrange(1 << 40)) for _ in range(n))
    pairs = [(words(84), i) for i in range(3000)]  # 80 common shingles and 10 of each text's own
    docs = spark.createDataFrame([(2 * i + k, f"{common} {words(10)}") for common, i in pairs for k in (0, 1)], "doc_id long, text string")
    assert near_duplicates(docs, min_percent=80).where("not kept").count() >= 0.998 * len(pairs)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(3, text, "a"), (2, text + " x", "b"), (9, "other", "c")], "doc_id long, text string, hub string")
    assert sorted(tuple(r) for r in without_near_duplicates(docs).collect()) == [(2, text + " x", "b"), (9, "other", "c")]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_table_entries_come_in_small_portions():
    side, n = 8, 10_000
    minima = np.random.default_rng(5).integers(0, 1 << 63, (n, 2 * side * BAND), dtype=np.uint64)
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([m.tobytes() for m in minima])], names=["doc", "minima"])
    made = [b.nbytes for b in _table_keys(side, 3)(iter([batch]))]
    entry = 16 + 2 * side * BAND
    assert sum(made) >= n * side * side * entry and max(made) < 8 << 20
