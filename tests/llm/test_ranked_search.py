import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from quayside.llm.ranked_search import Points, Search, count_terms, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def brute_force(docs, items, k):
    counted = [(i, terms_of(t)) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for i, text in items:
        if i is not None:
            asked[i] |= set(terms_of(text))
    out = []
    for item, terms in asked.items():
        scored = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(8)
    words = ["Sun", "tree", "río", "STONE", "x1", "cloud", "ÉTÉ", "été", "the", "a"] + [f"w{i}" for i in range(300)]
    text = lambda n: "".join(rng.choice(words[: rng.choice([5, 40, 310])]) + rng.choice([" ", ", ", "\n", "-", "_", " ", "\x7f"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(1500)]
    docs += [(2000 + i, docs[5][1]) for i in range(80)]  # ties
    docs += [(3000, None), (3001, ""), (3002, "?!"), (3003, "tree " * 5000), (None, docs[5][1]), (-4, docs[5][1]), docs[6], docs[6]]
    items = [(i, text(rng.randint(1, 25))) for i in range(60)]
    items += [(100, docs[5][1]), (101, None), (102, ""), (103, "nowhere"), (104, "tree"), (104, "sun"), (None, "tree"), items[0]]
    documents = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, item_id int, score int").repartition(4)
    asked = spark.createDataFrame([(*i, 3) for i in items], "item_id long, text string, doc_id int")
    expected = brute_force(docs, items, 50)
    assert sorted(map(tuple, rank_documents(documents, asked).collect())) == expected
    assert sorted(map(tuple, rank_documents(documents, asked, k=3, item_bytes=2000).collect())) == brute_force(docs, items, 3)


def test_terms_of_nearly_all_documents_weigh_nothing(spark):
    docs = [(i, "the" if i else "the sun") for i in range(1200)]
    items = [(1, "the"), (2, "the sun"), (3, "The THE")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert [tuple(r) for r in rank_documents(*frames).collect()] == brute_force(docs, items, 50)
    assert rank_documents(frames[0], frames[1].where("item_id <> 2")).count() == 0


def test_batches_of_other_topics_are_never_scored():
    rng = np.random.default_rng(4)

    def points(topics, size):
        terms = np.concatenate([100 * t + rng.choice(100, size, replace=False) for t in topics])
        return Points(terms, rng.integers(1, 1000, len(terms)).astype(float), np.arange(0, len(terms) + 1, size))

    items, docs = points(np.arange(40) % 10, 20), points(np.arange(4000) % 10, 50)
    search = Search(items, 5, 1000, np.zeros(40, dtype=np.int64))
    search.add(np.arange(4000), docs)
    assert search.scored < 0.3 * 40 * 4000
    dense = lambda p: np.array([np.bincount(p.terms[a:b], p.values[a:b], 1000) for a, b in zip(p.ends, p.ends[1:])])
    scores = dense(items) @ dense(docs).T
    item, score, doc = search.results()
    expected = [(i, -s, d) for i in range(40) for s, d in sorted(zip(-scores[i], range(4000)))[:5]]
    assert sorted(zip(item, -score, doc)) == sorted((i, -s, d) for i, s, d in expected)


def test_long_texts_are_counted_whole():
    assert count_terms("Ab c, " * 500_000) == {b"ab": 500_000, b"c": 500_000}
    assert count_terms("é" * 2_000_000).total() == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "tree")], none.schema)
    assert [rank_documents(d, i).count() for d, i in ((none, none), (none, one), (one, none))] == [0, 0, 0]
    assert [tuple(r)[:3] for r in rank_documents(one, one).collect()] == [(1, 1, 1)]
