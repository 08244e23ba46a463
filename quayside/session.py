"""Session-level helpers: shared scratch space, unique table names and table paths.

Scratch output always goes under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
so an executor lost mid-job never strands data on one machine's local disk.  When the session does
not name one (a bare local session), a folder under the warehouse directory is registered instead.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables of this session.

    Reads ``spark.checkpoint.dir``; only when the session leaves it unset is a folder under the
    warehouse directory registered as the checkpoint folder.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = warehouse.rstrip("/") + "/_quayside_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(prefix: str) -> str:
    """A table name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a feed table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and return a DataFrame reading it.

    Used by iterative jobs so that plans stay short and a lost executor costs one step, not every
    earlier one.  A Parquet write computes the input once (``checkpoint()`` without caching computes
    it twice) and the read-back carries file statistics for adaptive planning.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def quote_ident(name: str) -> str:
    """Back-quote an identifier for Spark SQL (names may hold spaces, dots or accents)."""
    return "`" + name.replace("`", "``") + "`"
