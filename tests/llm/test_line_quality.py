import random
import re
from collections import Counter

from quayside.llm.line_quality import judge_quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_brute_force(spark):
    rng = random.Random(2)
    pieces = ["a", "bb", "Été", "#x", "a|b", "$", "\n", "\n\n", "\t", "one two three four five six\n", "😀", "\x0b", "\r\n", " "]
    rows = [(i, " ".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))), "s") for i in range(300)]
    rows += [(None, None, None), (300, "", None), (301, "\n", "s"), (5, rows[5][1], "s"), (302, "a b c d " * 30_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = judge_quality(docs).select(
        "doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted(((d, t, *measures(t)) for d, t, _ in rows), key=repr)


def test_documents_of_boilerplate_are_rejected_and_copies_are_not(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abcdefghijklmnop") * 3 + str(rng.randint(0, 99)) for _ in range(n))
    banner = "accept all cookies to go on reading this page please"
    menu = "home news sports weather contact about us imprint privacy terms"
    rows = [(i, f"{banner}\n{text(30)}\n{menu}\n{text(3)}", "h1") for i in range(40)]
    rows += [(100 + i, f"{banner}\n{menu.upper()}  \n{text(2)}", "h1") for i in range(40)]
    copied = "\n".join(text(12) for _ in range(4))
    rows += [(200 + i, copied, "h1") for i in range(60)]
    rows += [(300, f"{banner}\n{menu}\nok", "h2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.clean_text for r in judge_quality(docs, max_documents=20).where("kept").collect()}
    assert kept.keys() == {*range(40), *range(200, 260), 300}
    own = lambda text, host: "\n".join(x for x in text.split("\n") if host != "h1" or x not in (banner, menu))
    assert kept == {i: own(t, host) for i, t, host in rows if i in kept}


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, Kept string, line int, doc string")
    out = judge_quality(docs)
    assert out.count() == 0 and {"line", "doc", "kept"} <= set(out.columns) and "Kept" not in out.columns
