"""Quality rules for documents: repetition and length within a text, boilerplate across a host.

Lines that many different documents of one host hold are boilerplate.  They are removed, and a document
that is little more than such lines is rejected.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import replace_columns
from quayside.session import cut_lineage, read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_DOCUMENTS = 100
WINDOW = 5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACES[1:], " " * 5), " "), "")


def _covered_words(windows: Column) -> Column:
    """Number of words in windows whose hash occurs more than once."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(pairs: Column) -> Column:
        def starts(x: Column, k: Column) -> Column:
            same = (F.get(pairs, k - 1)["h"] == x["h"]) | (F.get(pairs, k + 1)["h"] == x["h"])
            return F.when(same, x["i"])

        return F.sort_array(F.array_compact(F.transform(pairs, starts)))

    def covered(places: Column) -> Column:
        def length(p: Column, k: Column) -> Column:
            return F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))

        return F.aggregate(F.transform(places, length), F.lit(0), lambda total, x: total + x)

    return let(let(ordered, repeated), covered)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in five-word windows found twice or more in the text."""

    def of_windows(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered_words(windows)).otherwise(0)

    def of_words(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(own) - (WINDOW - 1))
        windows = F.transform(starts, lambda i: F.xxhash64(F.slice(own, i, WINDOW)))
        return F.when(F.size(own) > WINDOW, let(windows, of_windows)).otherwise(0)

    return let(words, of_words)


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACES))))


def _boilerplate(docs: DataFrame, max_documents: int) -> DataFrame:
    """Per (doc, print): the lines that more than ``max_documents`` documents of the host hold, as hashes, and their words' number.

    Copies of one document must not turn its lines into boilerplate, so documents are told apart, for
    each line, by the company it keeps: the smallest and the largest hash among their other lines.
    """
    hashed = F.transform(
        _lines(F.col("text")),
        lambda line: F.struct(
            _line_hash(line).alias("line"), F.size(words_of(line)).alias("words")
        ),
    )
    rows = docs.select("doc", "print", "host", hashed.alias("lines"))
    order = F.sort_array(F.array_distinct(F.col("lines.line")))
    rows = rows.withColumn("order", order).select(
        "doc", "print", "host", F.slice("order", 1, 2).alias("low"), F.slice("order", -F.least(F.size("order"), F.lit(2)), 2).alias("high"), F.explode("lines").alias("x")
    )
    other = lambda ends, near, far: F.when(F.get(ends, near) == F.col("line"), F.get(ends, far)).otherwise(F.get(ends, near))
    rows = rows.select("doc", "print", "host", "low", "high", "x.*")
    company = F.xxhash64(other(F.col("low"), F.lit(0), F.lit(1)), other(F.col("high"), F.size("high") - 1, F.size("high") - 2))
    lines = rows.select("doc", "print", "host", "line", "words", company.alias("company"))
    documents = lines.select("host", "line", "company").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
    common = cut_lineage(documents.where(F.col("n") > max_documents).select("host", "line"), "common_lines")
    found = lines.select("doc", "print", "host", "line", "words").join(common, ["host", "line"])
    return found.groupBy("doc", "print").agg(F.sum("words").alias("common_words"), F.collect_set("line").alias("common_lines"))


def judge_quality(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Measures and a verdict for each document of ``docs`` (doc_id, text and the ``host`` column).

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, common_words, base_failed, kept and
    clean_text (the text without the lines that count as common), replacing columns of these names; all other columns stay.  A document fails the base rules with fewer
    than ten words, or with over a fifth of its words in repeated five-word windows.  It is also rejected
    if it holds lines that over ``max_documents`` documents of its host share and fewer than ten words
    are left without them.  Null texts have no words; documents without a host share one.  Repeated rows get equal verdicts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.xxhash64("text", "doc_id", host).alias("print")]
    keyed = docs.select(*key, F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), text.alias("text"))
    common = _boilerplate(keyed, max_documents)
    measured = replace_columns(
        docs.select("*", key[0].alias("_doc"), key[1].alias("_print")),
        {
            "n_words": F.size(words_of(text)).cast("long"),
            "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(words_of(text)).cast("long"),
        },
    )
    common = common.select(F.col("doc").alias("_doc"), F.col("print").alias("_print"), F.col("common_words").alias("_common"), F.col("common_lines").alias("_common_lines"))
    joined = measured.join(common, ["_doc", "_print"], "left").drop("_doc", "_print")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    depleted = F.col("_common").isNotNull() & (F.col("n_words") - F.col("_common") < MIN_WORDS)
    own_lines = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("_common_lines", _line_hash(line)))
    clean = F.when(F.col("_common_lines").isNull(), F.col("text").cast("string")).otherwise(F.array_join(own_lines, "\n"))
    verdict = {"common_words": F.coalesce("_common", F.lit(0)), "base_failed": failed, "kept": ~failed & ~depleted, "clean_text": clean}
    return replace_columns(joined, verdict).drop("_common", "_common_lines")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures, verdict and text without boilerplate of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return judge_quality(docs).drop("text", "source")
