"""Fixed-width feed files: lines with their file and position, cut into named fields.

Feed files arrive either as a table of lines (``file_name, line_no, line``) or as text files in a
folder.  Both are turned into the same three columns, after which everything is plain column
expressions (``substring``) inside whole-stage codegen - no per-line Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.layout import EVENT_RECORD_LAYOUT, slice_columns, strip_cr


def fixed_width_scan(
    lines: DataFrame,
    layout: Sequence[tuple[str, int, int]] = EVENT_RECORD_LAYOUT,
    offsets: str = "inclusive",
    line_col: str = "line",
    keep: Sequence[str] = ("file_name", "line_no"),
    trim: bool = False,
) -> DataFrame:
    """Cut every line into one string column per layout field, keeping every line.

    A trailing carriage return is removed first; fields are untrimmed unless ``trim`` is set.
    """
    fields = slice_columns(strip_cr(line_col), layout, offsets)
    if trim:
        fields = [F.trim(c).alias(name) for c, (name, _, _) in zip(fields, layout)]
    return lines.select(*[F.col(k) for k in keep], *fields)


def feed_files_as_lines(files: DataFrame, path_col: str = "path", text_col: str = "value") -> DataFrame:
    """Turn whole-file rows (path, text) into (file_name, line_no, line) with 1-based line numbers.

    Lines end at ``\\n``; a carriage return before it stays part of the line (as in the line table).
    A final newline does not start an extra empty line.
    """
    text = F.col(text_col)
    body = F.when(text.endswith("\n"), F.expr(f"substring({text_col}, 1, length({text_col}) - 1)")).otherwise(text)
    exploded = files.select(
        F.regexp_extract(F.col(path_col), r"([^/]+)$", 1).alias("file_name"),
        F.posexplode(F.split(body, "\n")).alias("pos", "line"),
        (text == F.lit("")).alias("__empty"),
    )
    return exploded.where(~F.col("__empty")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def read_feed_files(spark: SparkSession, path: str, encoding: str = "UTF-8", encodings: DataFrame | None = None) -> DataFrame:
    """Read a folder of feed files as (file_name, line_no, line).

    ``encoding`` is one that Spark's ``decode`` knows, such as ``ISO-8859-1``.  Where files differ,
    ``encodings`` (file_name, encoding) names those in another one.  Only line feeds end a line, not the
    other characters that some encodings count as line breaks.

    Each file is read whole (one row per file), so line numbers are exact whatever the split size;
    parallelism comes from the number of files.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    if encodings is None:
        files = files.withColumn("encoding", F.lit(encoding))
    else:
        named = encodings.select(F.col("file_name").alias("name"), "encoding")
        files = files.withColumn("name", F.regexp_extract("path", r"([^/]+)$", 1)).join(named, "name", "left")
        files = files.withColumn("encoding", F.coalesce("encoding", F.lit(encoding)))
    # The text reader hands on the bytes of a file as they are.
    text = F.when(F.upper("encoding") == "UTF-8", F.col("value")).otherwise(F.expr("decode(CAST(value AS BINARY), encoding)"))
    return feed_files_as_lines(files.select("path", text.alias("value")))
