"""SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with each ``{name}`` standing for the DataFrame passed as ``name=...``.

    Spark registers the frames as views for the statement only, so no global name is claimed and
    concurrent jobs cannot see each other's views.
    """
    return spark.sql(query, **frames)


def sql_over_views(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run a SQL text that refers to ``tables`` by their plain names.

    For texts that come from elsewhere and hold no placeholders.  The names are views of the session while
    the text is analysed; one that is taken already raises and stays as it was.
    """
    made = []
    try:
        for name, df in tables.items():
            df.createTempView(name)
            made.append(name)
        return spark.sql(query)
    finally:
        for name in made:
            spark.catalog.dropTempView(name)
