import random
from collections import defaultdict

from quayside.llm.line_dedup import drop_repeated_lines

SPACES = " \t\n\x0b\x0c\r"


def brute_force(rows, min_length=10):
    order = lambda d: -(1 << 63) if d is None else d
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_length or min(holders[key(x)]) == order(doc_id)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_equals_brute_force(spark):
    rng = random.Random(1)
    lines = ["", "short", "exactly 10", "  Exactly 10\r", " exactly 10", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", "a long common line", "A LONG common line "]
    lines += [f"own line number {i}" for i in range(40)]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 12)))) for i in range(120)]
    rows += [(None, None), (None, "a long common line"), (3, "a long common line\nexactly 10"), (4, rows[4][1]), (900, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted((tuple(r) for r in out.collect()), key=repr) == brute_force(rows)


def test_keeps_other_columns_and_replaces_its_own(spark):
    docs = spark.createDataFrame([(1, "one line of text", "a", 5), (2, "one line of text", "b", 5)], "doc_id long, text string, high string, N_LINES int")
    out = drop_repeated_lines(docs)
    assert sorted(out.columns) == ["doc_id", "high", "n_dropped", "n_lines", "text"]
    assert sorted((r.high, r.text, r.n_lines, r.n_dropped) for r in out.collect()) == [("a", "one line of text", 1, 0), ("b", "", 1, 1)]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
