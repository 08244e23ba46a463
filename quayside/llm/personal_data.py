"""Personal data in texts: well-formed identifiers, and others found through the words before them.

Emails, IP addresses, card and phone numbers with a valid form are the seeds.  The two words before a
seed are a pattern.  A pattern counts for as much as the share of its occurrences that introduce known
identifiers; patterns that score high, over several different identifiers, add the unknown values they
introduce, and those values vouch for further patterns in the next round.  Everything runs as DataFrame
expressions, and the graph of patterns and values is the only thing that is joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import replace_columns
from quayside.llm.line_quality import let
from quayside.session import cut_lineage, read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
MIN_VALUES = 3
MIN_SCORE = 0.8
MIN_DIGITS = 4
PART = 16  # common phrases are ruled out on one in so many texts
BLOCK = 64  # steps whose values are gathered in one array
CUT_BITS = 12  # texts are cut into stretches of 2**12 characters to be read from anywhere

# Possessive quantifiers and look-behinds keep matching linear; the matches are those of the plain forms.
_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
_SPACE = r"[ \t-\r]"
_WORD = r"[^ \t-\r]"
# Numbers may be written in groups, up to ten of them (19 digits in pairs): a word of digits, brackets, dots,
# hyphens and slashes goes on after a single space or a free-standing hyphen if another such word follows.
_GROUP = r"[(]?+[0-9][0-9()./-]*+"
_JOINED = rf"(?:[+]?+{_GROUP}(?<=[0-9)]) (?:- )?+(?={_GROUP}[^ \t-\r0-9A-Za-z@]*+(?!{_WORD}))){{0,9}}+"
_CANDIDATE = rf"(?<!{_WORD}){_JOINED}[^ \t-\r0-9@]*+[0-9@]{_WORD}*+"
_BEFORE = rf"(?<!{_WORD}){_WORD}++{_SPACE}++{_WORD}++{_SPACE}++$"


def _digits(value: Column) -> Column:
    return F.translate(value, " ().+-", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _is_valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


_SPAN = "struct<kind:string,start:int,end:int,value:string,pattern:bigint>"
_MATCH = "struct<kind:string,start:int,end:int,value:string,before:string>"


def _with_pattern(match: Column) -> Column:
    """A match as a span: a hash of the two words before it (null if there are not two) replaces the text before it."""
    words = F.rtrim(F.regexp_replace(F.regexp_extract(match["before"], _BEFORE, 0), f"{_SPACE}+", " "))
    pattern = let(words, lambda w: F.when(w != "", F.xxhash64(F.lower(w))))
    return F.struct(match["kind"], match["start"], match["end"], match["value"], pattern.alias("pattern")).cast(_SPAN)


def _running(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """The values, of type ``kind``, that ``step(state, item)`` gives along ``items`` besides the next state.

    Every step copies what has been gathered so far.  To keep long texts cheap, the states at the start of
    short blocks are found first, and each block then gathers its own values.
    """

    def gather(done: Column, item: Column) -> Column:
        after, value = step(done["state"], item)
        return F.struct(after.alias("state"), F.array_append(done["values"], value.cast(kind)).alias("values"))

    def values(block: Column, start: Column) -> Column:
        none = F.array().cast(f"array<{kind}>")
        return F.aggregate(block, F.struct(start.alias("state"), none.alias("values")), gather, lambda done: done["values"])

    def next_start(starts: Column, block: Column) -> Column:
        return F.array_append(starts, F.aggregate(block, F.element_at(starts, -1), lambda done, item: step(done, item)[0]))

    def of_blocks(blocks: Column) -> Column:
        starts = F.aggregate(F.slice(blocks, 1, F.size(blocks) - 1), F.array(state), next_start)
        return F.flatten(F.zip_with(blocks, starts, values))

    def of_items(own: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(own) / BLOCK).cast("int"))
        return let(F.transform(numbers, lambda b: F.slice(own, b * BLOCK + 1, BLOCK)), of_blocks)

    return let(items, of_items)


def _matches(text: Column, form: str, kind: str) -> Column:
    """All matches of ``form``, each with up to 200 characters of the text before it."""
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    gaps = F.split(text, form, -1)
    pairs = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"))

    def step(done: Column, x: Column) -> tuple[Column, Column]:
        start = done["end"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        before = F.right(F.concat(done["before"], F.right(x["gap"], F.lit(200))), F.lit(200))
        match = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"))
        after = F.right(F.concat(before, x["value"]), F.lit(200))
        return F.struct(end.alias("end"), after.alias("before")), match

    return _running(pairs, F.struct(F.lit(0).alias("end"), F.lit("").alias("before")), step, _MATCH)


def seed_spans(text: Column) -> Column:
    """Well-formed identifiers of ``text``, by kind and start, as structs of kind, start, end, value and pattern.

    Positions count characters from 0, and the end is exclusive.  Per kind, matches are taken from the
    left without overlap; a match that fails its check (address parts to 255, card numbers of 13 to 19
    digits with a valid check digit, phone numbers of 9 to 15 digits) is dropped and not tried again.
    """
    none = F.array().cast(f"array<{_SPAN}>")
    parts = []
    for kind in KINDS:
        spans = F.transform(F.filter(_matches(text, _FORMS[kind], kind), _is_valid(kind)), _with_pattern)
        parts.append(F.when(text.contains(_NEEDS[kind]) & text.rlike(_FORMS[kind]), spans).otherwise(none))
    return F.concat(*parts)


def _candidates(text: Column, seeds: Column) -> Column:
    """Words with a digit or an at sign, and numbers in groups, that touch no seed and could be an identifier."""
    is_other = _is("other")
    as_match = lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"], F.lit(None).cast("string").alias("before")).cast(_MATCH)
    placed = lambda s: F.struct(s["start"].alias("start"), is_other(s).alias("other"), s.alias("span"))
    ordered = F.sort_array(F.transform(F.concat(F.transform(seeds, as_match), _matches(text, _CANDIDATE, "other")), placed))

    def step(busy: Column, x: Column) -> tuple[Column, Column]:
        """``busy`` is where the seeds so far end."""
        after = F.when(x["other"], busy).otherwise(F.greatest(busy, x["span"]["end"]))
        return after, F.struct(busy.alias("busy"), x["span"].alias("span"))

    def free(items: Column) -> Column:
        def part(x: Column, i: Column) -> Column:
            """Candidates don't overlap, so a seed that begins within one comes next.  A number in groups ends there."""
            c, following = x["span"], F.get(items, i + 1)["span"]
            own = F.substring(c["value"], F.lit(1), following["start"] - c["start"])
            value = F.regexp_replace(own, "[ -]+$", "")
            cut = F.struct(c["kind"], c["start"], (c["start"] + F.length(value)).alias("end"), value.alias("value"), c["before"])
            broken = F.coalesce(~is_other(following) & (following["start"] < c["end"]), F.lit(False))
            rest = F.when(~broken, c).when(own.endswith(" "), cut.cast(_MATCH))
            return F.when(is_other(c) & (x["busy"] <= c["start"]), rest)

        return F.transform(items, part)

    digits = lambda c: F.length(F.regexp_replace(c["value"], "[^0-9]", "")) >= MIN_DIGITS
    likely = lambda c: c["value"].contains("@") | digits(c)
    items = _running(ordered, F.lit(0), step, f"struct<busy:int,span:{_MATCH}>")
    return F.when(text.rlike("[0-9@]"), F.filter(F.transform(F.filter(let(items, free), likely), _with_pattern), lambda c: c["pattern"].isNotNull()))


def _phrases(docs: DataFrame) -> DataFrame:
    """All pairs of neighbouring words in the texts of ``docs``, as the hashes that patterns have."""
    text = F.lower(F.col("text").cast("string"))
    words = docs.select(F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "").alias("words")).where(F.size("words") > 1)
    pairs = words.select(F.inline(F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("a"), F.slice("words", 2, F.size("words")).alias("b"))))
    return pairs.select(F.xxhash64(F.concat_ws(" ", "a", "b")).alias("pattern"))


def _good_patterns(known: DataFrame, unknown: DataFrame, totals: DataFrame) -> DataFrame:
    """(pattern, kind) of the patterns that score high; ``totals`` tells how often each pattern occurs."""
    values = known
    for i in range(ROUNDS):
        scores = values.groupBy("kind", "pattern").agg(F.count("*").alias("n"), F.sum("times").alias("times")).join(totals, "pattern")
        good = scores.where((F.col("n") >= MIN_VALUES) & (F.col("times") / F.col("total") >= MIN_SCORE))
        good = cut_lineage(good.groupBy("pattern").agg(F.max_by("kind", "n").alias("kind")), "patterns")
        if i < ROUNDS - 1:
            new = unknown.join(good, "pattern").select("kind", "value").distinct()
            learnt = unknown.join(new, "value").select("kind", "pattern", "value", "times")
            values = cut_lineage(known.union(learnt), "known_values")
    return good


def _discover(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Candidates introduced by high-confidence patterns, as (_row, spans); ``docs`` holds the texts."""
    seeds = found.select(F.explode("_seeds").alias("s")).select("s.kind", "s.pattern", "s.value")
    times = F.count("*").alias("times")
    known = cut_lineage(seeds.where("pattern is not null").groupBy("kind", "pattern", "value").agg(times), "known_values")
    others = found.select("_row", F.explode("_candidates").alias("s")).select("_row", "s.*")
    others = cut_lineage(others.drop("kind"), "candidate_values")
    unknown = cut_lineage(others.groupBy("pattern", "value").agg(times), "candidate_counts")
    followed = known.select("pattern", "times").union(unknown.select("pattern", "times")).groupBy("pattern").agg(F.sum("times").alias("total"))
    followed = cut_lineage(followed, "pattern_totals")
    # A pattern occurs at least as often as a value follows it.  Scored by that, and with all kinds taken as
    # one, every good pattern passes and few others do, so only these are counted over all texts.
    of_any_kind = known.groupBy(F.lit("any").alias("kind"), "pattern", "value").agg(F.sum("times").alias("times"))
    possible = followed.join(_good_patterns(of_any_kind, unknown, followed).select("pattern"), "pattern")
    # Phrases that are too common already in a part of the texts are out for good.
    part = _phrases(docs.where(F.pmod(F.xxhash64("text"), F.lit(PART)) == 0)).groupBy("pattern").agg(F.count("*").alias("seen"))
    possible = possible.join(part, "pattern", "left").where(F.col("total") >= MIN_SCORE * F.coalesce("seen", F.lit(0)))
    possible = cut_lineage(possible.select("pattern", "total"), "possible_patterns")
    seen = _phrases(docs).join(possible, "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("seen"))
    totals = possible.join(seen, "pattern", "left").select("pattern", F.greatest("total", "seen").alias("total"))
    totals = cut_lineage(totals, "pattern_totals")
    good = _good_patterns(known, unknown, totals)
    return others.join(good, "pattern").groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("_found")
    )


def find_personal_data(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``personal_data``, an array of (kind, start, end, seed) in the order of kind and start.

    ``seed`` tells well-formed identifiers from those found by context; a word found by context never
    overlaps a seed.  Null texts have no spans.  A column of the same name is replaced, others stay;
    ``keep_text=False`` drops the text and so avoids carrying it along.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    seeded = docs.withColumn("_seeds", seed_spans(text))
    analysed = seeded.select(
        *[F.col(f"`{c}`") for c in docs.columns if keep_text or c.lower() != "text"],
        F.monotonically_increasing_id().alias("_row"),
        "_seeds",
        _candidates(text, F.col("_seeds")).alias("_candidates"),
    )
    found = cut_lineage(analysed, "personal_data")
    joined = found.drop("_candidates").join(_discover(found, docs), "_row", "left")
    span = lambda seed: lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(seed).alias("seed"))
    spans = F.concat(
        F.transform("_seeds", span(True)),
        F.coalesce(F.transform("_found", span(False)), F.array().cast("array<struct<kind:string,start:int,end:int,seed:boolean>>")),
    )
    by_kind = F.concat(*[F.sort_array(F.filter(spans, _is(kind))) for kind in KINDS])
    return replace_columns(joined, {"personal_data": by_kind}).drop("_row", "_seeds", "_found")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans are replaced by the first one's kind.  Null texts stay null, and so do all other columns.
    """
    found = find_personal_data(docs)
    spans = F.sort_array(F.transform("personal_data", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def of_stretches(stretches: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.shiftright(start, CUT_BITS)
            near = F.array_join(F.slice(stretches, first + 1, F.shiftright(end, CUT_BITS) - first + 1), "")
            return F.substring(near, start - F.shiftleft(first, CUT_BITS) + 1, end - start)

        def step(done: Column, s: Column) -> tuple[Column, Column]:
            mark = F.concat(between(done, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
            return F.greatest(done, s["end"]), F.when(s["start"] >= done, mark).otherwise("")

        parts = _running(spans, F.lit(0), step, "string")
        return F.concat(F.array_join(parts, ""), between(F.array_max("personal_data.end"), F.length("text")))

    stretches = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{1 << CUT_BITS}}}"), F.lit(0))
    redacted = F.when(F.size("personal_data") > 0, let(stretches, of_stretches)).otherwise(F.col("text"))
    kept = [F.col(f"`{c}`") if c != "text" else redacted.alias("text") for c in docs.columns if c.lower() != "personal_data"]
    return found.select(*kept)


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many well-formed identifiers of each kind it holds, a digest of their places, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_text=False)
    seeds = F.filter("personal_data", lambda s: s["seed"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter(seeds, _is(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(seeds), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
