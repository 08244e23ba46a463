import random
import re

from quayside.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, width):
    first = {}
    split = [(-(1 << 63) if d is None else d, d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    for doc, _, words in split:
        for s in range(len(words) - width + 1):
            key = tuple(words[s : s + width])
            first[key] = min(first.get(key, (doc, s)), (doc, s))
    out = []
    for doc, doc_id, words in split:
        gone = set()
        for s in range(len(words) - width + 1):
            if first[tuple(words[s : s + width])] < (doc, s):
                gone.update(range(s, s + width))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def made_up_rows(rng, n, width):
    word = lambda: rng.choice(["a", "b", "the", "Été", "x1"]) + str(rng.randint(0, 99))
    shared = [[word() for _ in range(rng.randint(width // 2, 4 * width))] for _ in range(6)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = rng.choice(shared)
            cut = rng.randint(0, len(part) // 2)
            words += part[cut:] if rng.random() < 0.5 else [word() for _ in range(rng.randint(0, 30))]
        rows.append((i * 3, rng.choice([" ", "\n", " \t", "\x0b"]).join(words)))
    return rows


def test_equals_brute_force_across_many_chunks(spark):
    for seed, width, chunk_bytes in ((1, 20, 2000), (2, 8, 700), (3, 20, 1 << 20)):
        rng = random.Random(seed)
        rows = made_up_rows(rng, 150, width)
        rows += [(None, rows[4][1]), (None, None), (9, rows[3][1]), (9, rows[3][1]), (5000, "same " * 100), (5001, "y" * 100_000)]
        rng.shuffle(rows)
        docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, chunk int")
        out = remove_repeated_passages(docs, width, chunk_bytes).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in out), key=repr) == brute_force(rows, width)
        assert all(sum(x.length for x in r.repeats) == r.n_removed for r in out)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_exchanged_once(spark, capsys):
    docs = spark.createDataFrame(made_up_rows(random.Random(4), 100, 20), "doc_id long, text string")
    out = remove_repeated_passages(docs, 20, 1000)
    out.collect()
    out.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") >= 2
