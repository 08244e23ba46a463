"""File outputs: JSON Lines folders named after entity and date, checked rows by outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Timestamps keep microseconds and their offset, so a read-back with the same format is exact.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def entity_folder(dest: str, entity: str, date) -> str:
    if date is None or str(date) in ("", "None"):
        raise ValueError(f"no date for {entity}; refusing to write an undated folder")
    return f"{dest.rstrip('/')}/{entity}_{date}"


def write_json_folder(
    df: DataFrame, dest: str, entity: str, date, single_file: bool = False
) -> str:
    """Write ``df`` as JSON Lines under ``<dest>/<entity>_<date>``; fails if that folder exists.

    Null fields are omitted by the JSON writer.  ``single_file`` shuffles into one partition first
    (``repartition(1)``, so the upstream scan keeps its parallelism).
    """
    path = entity_folder(dest, entity, date)
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    return path


def write_by_outcome(checked: DataFrame, path: str) -> None:
    """Write checked rows in one pass: ``outcome=accepted`` holds those whose reason is 'ok', ``outcome=quarantine`` the rest.

    Fails if ``path`` exists.
    """
    outcome = F.when(F.col("reason") == "ok", "accepted").otherwise("quarantine")
    checked.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)
