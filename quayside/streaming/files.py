"""Streams of landed files: fixed-width event files and XML exposure documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.layout import EVENT_RECORD_LAYOUT, slice_columns, strip_cr
from quayside.plans.credit_events import WAREHOUSE_FIELDS
from quayside.plans.exposures import FLAT_EXPOSURE, split_documents


def landed_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of whole files from ``landing``: (file_name, content), one row per file.

    The file source remembers every path it has read (in the checkpoint), so a file landing again
    under the same name is not read again, while a resend under another name is.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing)
    return files.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("content"),
    )


def records_of_files(files: DataFrame) -> DataFrame:
    """Per whole file: its record lines (first and last line dropped) cut by the event layout.

    Works row by row - each file is one row - so it is valid on a stream without any state.
    """
    text = F.col("content")
    body = F.when(text.endswith("\n"), F.expr("substring(content, 1, length(content) - 1)")).otherwise(text)
    lines = files.select("file_name", F.split(body, "\n").alias("__lines"))
    exploded = lines.select(
        "file_name", F.size("__lines").alias("__n"), F.posexplode("__lines").alias("__pos", "line")
    ).where((F.col("__pos") > 0) & (F.col("__pos") < F.col("__n") - 1))
    cut = exploded.select(*slice_columns(strip_cr("line"), EVENT_RECORD_LAYOUT))
    return cut.select(*WAREHOUSE_FIELDS)


def ingest_event_stream(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Continuously load landed event files into a Parquet table partitioned by snapshot_date.

    The file sink commits each micro-batch exactly once (its log lives next to the data), and the
    checkpoint holds the source's read files: stopping and restarting neither loses nor repeats a file.
    Runs until every file present has been loaded when started with ``availableNow``.
    """
    records = records_of_files(landed_files(spark, landing, max_files_per_trigger))
    return (
        records.writeStream.format("parquet")
        .partitionBy("snapshot_date")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table_path)
    )


def read_event_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed event table (committed batches only); an empty snapshot date reads back as ''."""
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(c, StringType()) for c in WAREHOUSE_FIELDS])
    t = spark.read.schema(schema).parquet(table_path)
    return t.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c == "snapshot_date" else F.col(c)
                      for c in WAREHOUSE_FIELDS])


def convert_document_stream(
    spark: SparkSession, landing: str, dest: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Continuously convert landed XML documents into flat, dated Exposure and Limit rows.

    Each micro-batch writes ``<dest>/exposure/batch_id=<n>`` and ``<dest>/limit/batch_id=<n>`` (JSON
    Lines, partitioned by value date) and the rejected documents to ``<dest>/rejected/batch_id=<n>``.
    A batch replayed after a failure overwrites its own folders, so each file is converted once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        exposures, limits, rejected = split_documents(batch)
        exposures.write.mode("overwrite").partitionBy("value_date").json(f"{dest}/exposure/batch_id={batch_id}")
        limits.write.mode("overwrite").partitionBy("value_date").json(f"{dest}/limit/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{dest}/rejected/batch_id={batch_id}")

    docs = landed_files(spark, landing, max_files_per_trigger)
    return (
        docs.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_converted_exposures(spark: SparkSession, dest: str, schema) -> DataFrame:
    """Exposure rows written by ``convert_document_stream``: value_date (string) and flat columns."""
    from pyspark.sql.types import LongType, StructField, StructType

    fields = [f for f in schema.fields if f.name != "value_date"]
    full = StructType(fields + [StructField("batch_id", LongType()), StructField("value_date", LongType())])
    rows = spark.read.schema(full).json(f"{dest}/exposure")
    return rows.select(F.col("value_date").cast("string").alias("value_date"), *FLAT_EXPOSURE)
