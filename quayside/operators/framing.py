"""Framed files: a header line, records, a trailer line.

Per-file bounds are computed by an aggregate (one row per file, combined map-side) and joined back;
no window over a whole file is used, so one very large file does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.layout import strip_cr


def _bounds(lines: DataFrame, file_col: str, pos_col: str) -> DataFrame:
    return lines.groupBy(file_col).agg(
        F.min(pos_col).alias("__first"), F.max(pos_col).alias("__last")
    )


def header_trailer_trim(
    lines: DataFrame, file_col: str = "file_name", pos_col: str = "line_no",
    header: bool = True, trailer: bool = True,
) -> DataFrame:
    """Drop each file's first and/or last line, whatever they hold; other lines are unchanged."""
    b = _bounds(lines, file_col, pos_col)
    j = lines.join(b, file_col)
    cond = F.lit(True)
    if header:
        cond = cond & (F.col(pos_col) > F.col("__first"))
    if trailer:
        cond = cond & (F.col(pos_col) < F.col("__last"))
    return j.where(cond).select(*lines.columns)


def load_audit(
    lines: DataFrame,
    partition_span: tuple[int, int] = (319, 326),
    file_col: str = "file_name",
    pos_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Per file: header line, record count, first record's partition value and trailer check.

    ``header`` is the first line (without a trailing carriage return); ``record_count`` counts the lines
    other than the first and last; ``first_partition`` is the ``partition_span`` (1-based, inclusive) of
    the first record, null without records; ``trailer_count`` is the number in a ``TRL`` + nine digits
    last line, else null; ``trailer_ok`` compares it with the record count.
    """
    b = _bounds(lines, file_col, pos_col)
    j = lines.join(b, file_col)
    pos, first, last = F.col(pos_col), F.col("__first"), F.col("__last")
    is_record = (pos > first) & (pos < last)
    agg = j.groupBy(file_col).agg(
        F.max_by(F.col(line_col), F.when(pos == first, pos)).alias("__header"),
        F.max_by(F.col(line_col), F.when(pos == last, pos)).alias("__trailer"),
        F.count(F.when(is_record, F.lit(1))).alias("record_count"),
        F.min_by(F.col(line_col), F.when(is_record, pos)).alias("__first_record"),
    )
    start, end = partition_span
    trailer = strip_cr("__trailer")
    trailer_count = F.when(trailer.rlike("^TRL[0-9]{9}$"), F.substring(trailer, 4, 9).cast("long"))
    return agg.select(
        file_col,
        strip_cr("__header").alias("header"),
        F.col("record_count").cast("long").alias("record_count"),
        F.substring(strip_cr("__first_record"), start, end - start + 1).alias("first_partition"),
        trailer_count.alias("trailer_count"),
        F.coalesce(trailer_count == F.col("record_count"), F.lit(False)).alias("trailer_ok"),
    )
