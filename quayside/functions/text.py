"""Text keys for comparing names across systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _name_key_udf():
    # Built inside a function so the UDF is shipped by value: executors need no copy of this package.
    def name_keys(s):
        import unicodedata

        def one(v):
            return " ".join(unicodedata.normalize("NFC", v).split()).casefold()

        return s.map(one, na_action="ignore")

    return F.pandas_udf(name_keys, "string")


def name_key(col: str | Column) -> Column:
    """Comparison key of a name: Unicode NFC, white space trimmed and collapsed, case folded.

    Spark has no built-in Unicode normalisation, so this is an Arrow-batched pandas UDF; callers
    apply it to distinct names only.
    """
    return _name_key_udf()(F.col(col) if isinstance(col, str) else col)
