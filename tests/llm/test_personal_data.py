"""All names, numbers and addresses here are made up for the tests."""

import random
import re

from quayside.llm.personal_data import KINDS, find_personal_data, redact_personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text):
    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(FORMS[k], text or "") if valid(k, m[0])]


def test_well_formed_identifiers_equal_brute_force(spark):
    rng = random.Random(6)
    pieces = ["a.b@x.org", "@", "é", "😀", "1.2.3.4", "256.1.1.1", "0255.0.00.1", "4111 1111 1111 1111", "4111-1111-1111-1112", ".", "7",
              "+1 (555) 010-9999", "+49 30 1234567", "+", " ", "-", "a@b", "%x@y-z.co.uk", "42", "\n", "5500000000000004", "word", "("]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))) for i in range(1500)]
    rows += [(None, None), (3, rows[3][1]), (9000, ""), (9001, "12" * 2000), (9002, "x" * 4000), (9003, "a@b.c " * 1000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, personal_data int")
    got = [(r.doc_id, r.text, [(s.kind, s.start, s.end) for s in r.personal_data if s.seed]) for r in find_personal_data(docs).collect()]
    assert sorted(got, key=repr) == sorted(((d, t, brute_force(t)) for d, t in rows), key=repr)


def test_very_long_words_take_linear_time(spark):
    docs = spark.createDataFrame([(1, "12" * 500_000), (2, "x" * 1_000_000), (3, "+1" + " " * 1_000_000)], "doc_id long, text string")
    assert [r.personal_data for r in find_personal_data(docs).collect()] == [[], [], []]


def test_texts_full_of_identifiers(spark):
    log = "".join(f"é user{i}@mail.org from 10.0.0.{i % 256}, id {i + 10_000}\n" for i in range(10_000))
    docs = spark.createDataFrame([(1, log)], "doc_id long, text string")
    spans = find_personal_data(docs).first().personal_data
    assert [(s.kind, s.start, s.end) for s in spans if s.seed] == brute_force(log)
    assert redact_personal_data(docs).first().text == re.sub(r"10[.][0-9.]+", "<IP>", re.sub(r"user\d+@mail.org", "<EMAIL>", log))


def test_context_leads_to_unseen_identifiers(spark):
    rng = random.Random(7)
    filler = lambda: " ".join(rng.choice(["sun", "tree", "river", "stone", "1984", "cloud"]) for _ in range(20))
    rows = [(i, f"{filler()} please call +1 555 01{i:02d} 777 {filler()}") for i in range(20)]
    rows += [(50, f"{filler()} please call 5550-1234 today {filler()}"), (51, f"{filler()} in 123456 {filler()}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    new = {(r.doc_id, s.kind, r.text[s.start : s.end]) for r in find_personal_data(docs).collect() for s in r.personal_data if not s.seed}
    assert new == {(50, "phone", "5550-1234")}


def found_by_context(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(s.kind, r.text[s.start : s.end]) for r in find_personal_data(docs).collect() for s in r.personal_data if not s.seed}


def test_copies_do_not_weaken_a_pattern(spark):
    texts = [f"so please contact user{i}@mail.org today" for i in range(10)] * 3
    assert found_by_context(spark, [*texts, "so please contact user@intranet today"]) == {("email", "user@intranet")}


def test_phrases_count_in_texts_without_identifiers(spark):
    texts = [f"so please contact user{i}@mail.org today" for i in range(10)]
    texts += ["please contact the office"] * 20 + ["please contact 2024 people"]
    assert found_by_context(spark, texts) == set()


def test_numbers_in_groups_and_after_other_numbers(spark):
    texts = [f"so please call +1 555 01{i:02d} 777 today" for i in range(40)]
    unseen = ["(555) 123-4567", "0151 2345678", "0151 - 2345679", "01 23 45 67 89"]
    texts += [f"room 12 please call {number} today" for number in unseen]
    texts += ["in 12 please call 5550-1234 3rd floor", "please call 5550-1235 10.0.0.1 now"]
    assert found_by_context(spark, texts) == {("phone", v) for v in [*unseen, "5550-1234", "5550-1235"]}
    short = [f"room {i} call +1 555 01{i:02d} 777 today" for i in range(40)] + ["room 12 call 5550-1234"] * 2
    assert found_by_context(spark, [t.replace(f"room {i}", "room 12") for i, t in enumerate(short)]) == {("phone", "5550-1234")}


def test_redaction_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "é mail a@b.org, or 10.0.0.1!", "x"), (2, None, "y"), (3, "none", None)], "doc_id long, text string, value string")
    out = redact_personal_data(docs)
    assert out.columns == docs.columns
    assert sorted(out.collect())[0].text == "é mail <EMAIL>, or <IP>!"
    assert {r.text for r in out.collect()} == {"é mail <EMAIL>, or <IP>!", None, "none"}


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
