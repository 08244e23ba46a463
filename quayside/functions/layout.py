"""Fixed-width record layouts and the column expressions that cut a line by them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bank credit-event record: (field, first position, last position), 1-based and inclusive,
# 405 characters in all.  Positions count characters, not bytes.
EVENT_RECORD_LAYOUT: list[tuple[str, int, int]] = [
    ("record_id", 1, 10),
    ("bank_code", 11, 15),
    ("local_party_id", 16, 65),
    ("event_id", 66, 95),
    ("event_code", 96, 98),
    ("event_subcode", 99, 102),
    ("event_comment", 103, 302),
    ("issuing_bank_code", 303, 307),
    ("event_status", 308, 310),
    ("opened_date", 311, 318),
    ("snapshot_date", 319, 326),
    ("closed_date", 327, 334),
    ("technical_flag", 335, 335),
    ("dispute_flag", 336, 336),
    ("contract_id", 337, 386),
    ("amount", 387, 405),
]
EVENT_RECORD_LENGTH = 405


def layout_fields(layout: Sequence[tuple[str, int, int]]) -> list[str]:
    return [name for name, _, _ in layout]


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return (files written with CRLF endings).

    Built from ``endswith`` and ``substr`` rather than a regular expression: predicates are not
    de-duplicated by the code generator, so this expression may run several times per row.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def slice_columns(
    line: str | Column,
    layout: Sequence[tuple[str, int, int]],
    offsets: str = "inclusive",
) -> list[Column]:
    """One string column per layout field, cut by character position.

    ``offsets="inclusive"`` reads (start, end) as 1-based inclusive positions; ``"half_open"`` reads
    them as 0-based, end-exclusive slice bounds.  A field wholly past the end of a short line is the
    empty string; a field cut by the line's end keeps the part present.  Values are not trimmed.
    """
    c = F.col(line) if isinstance(line, str) else line
    cols = []
    for name, start, end in layout:
        if offsets == "inclusive":
            pos, length = start, end - start + 1
        elif offsets == "half_open":
            pos, length = start + 1, end - start
        else:
            raise ValueError(f"unknown offsets convention {offsets!r}")
        if length <= 0:
            cols.append(F.lit("").alias(name))
        else:
            cols.append(F.substring(c, pos, length).alias(name))
    return cols
