"""Exposure documents without a declared schema: conversion of all fields found, and recovery of damaged files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.align import flatten_structs
from quayside.session import cut_lineage, fresh_table_name, read_table
from quayside.sinks.tables import create_table_as_select
from quayside.sources.xml_docs import EXPOSURE_TEXT, PARSE_OPTIONS, typed_exposure
from quayside.sources.xml_records import complete_records, record_fields

RECORD_TAGS = {"Exposure": "exposure", "Limit": "limit"}


@dataclass(frozen=True)
class FoundColumn:
    """A column of a flat table: its name, the path of its field in a record, and whether it holds a list."""

    name: str
    path: str
    repeated: bool

    def value(self) -> Column:
        values = F.col("values")[self.path]
        return (values if self.repeated else F.get(values, 0)).alias(self.name)


def flat_columns(fields: list[tuple[str, bool, bool]]) -> list[FoundColumn]:
    """The columns of an entity's flat table from its fields, as (path, structured, repeated) over all records.

    A child that is structured in some record and never repeated is split in its parts, one level deep; any
    other is one column.  Fields that would share a column name raise, as one of them would be lost; the
    warehouse doesn't tell names apart by case.
    """
    split = {path for path, structured, repeated in fields if structured and not repeated}
    columns = []
    for path, _, repeated in sorted(fields):
        parent, _, part = path.partition("/")
        if not part and path not in split:
            columns.append(FoundColumn(path, path, repeated))
        elif part and (not parent or parent in split):
            columns.append(FoundColumn(f"{parent}_{part}" if parent else part, path, repeated))
    sources: dict[str, list[str]] = {"value_date": ["the partition column"]}
    for c in columns:
        sources.setdefault(c.name.lower(), []).append(c.path)
    clashes = [paths for paths in sources.values() if len(paths) > 1]
    if clashes:
        raise ValueError(f"fields that would share a column name: {clashes}")
    return columns


def convert_discovered(docs: DataFrame, table_prefix: str) -> DataFrame:
    """Load the records of ``docs`` (file_name, content) into ``<prefix>_exposure`` and ``<prefix>_limit``.

    The tables have a column for every field that any record holds, and are partitioned by value_date; an
    entity without records gets none.
    Documents that are malformed or have no ValueDate are listed in ``<prefix>_rejected``.  Returns how many
    records fill each column: entity, value_date, column_name, n_filled.
    """
    spark = docs.sparkSession
    found = record_fields(docs, RECORD_TAGS).withColumn("value_date", F.expr("try_cast(value_date AS BIGINT)"))
    found = cut_lineage(found, "record_fields")
    accepted = F.col("well_formed") & F.col("value_date").isNotNull()
    reason = F.when(~F.col("well_formed"), "malformed").otherwise("no_value_date")
    create_table_as_select(found.where(~accepted).select("file_name", reason.alias("reason")).distinct(), f"{table_prefix}_rejected")

    records = found.where(accepted & F.col("entity").isNotNull())
    has = lambda column: F.bool_or(F.array_contains(column, F.col("path"))).alias(column)
    paths = records.select("entity", "structured", "repeated", F.explode(F.map_keys("values")).alias("path"))
    # One row per field of the record layout, however many records there are.
    fields = paths.groupBy("entity", "path").agg(has("structured"), has("repeated")).collect()
    columns = {e: flat_columns([(f.path, f.structured, f.repeated) for f in fields if f.entity == e]) for e in RECORD_TAGS.values()}
    for entity, own in columns.items():
        if own:
            rows = records.where(F.col("entity") == entity).select(*[c.value() for c in own], "value_date")
            create_table_as_select(rows, f"{table_prefix}_{entity}", ["value_date"])

    names = [(entity, c.path, c.name) for entity, own in columns.items() for c in own]
    names = spark.createDataFrame(names, "entity string, path string, column_name string")
    filled = records.select("entity", "value_date", F.explode("filled").alias("path"))
    counts = filled.groupBy("entity", "value_date", "path").agg(F.count("*").alias("n_filled"))
    return counts.join(names, ["entity", "path"]).select("entity", "value_date", "column_name", "n_filled")


def xml_convert_discovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert all documents into flat tables with every field found; return how often each column is filled."""
    return convert_discovered(read_table(spark, tables_dir, "xml_docs"), fresh_table_name("found_records"))


def recover_exposures(docs: DataFrame) -> DataFrame:
    """The exposures of malformed documents that are complete before the first error, flat and typed.

    Returns file_name, value_date (null unless the document's date is complete there) and the columns of a
    regular conversion.  Well-formed documents have no rows.
    """
    records = complete_records(docs, {"Exposure": "exposure"}).where("not well_formed")
    raw = F.from_xml("xml", EXPOSURE_TEXT, PARSE_OPTIONS)
    typed = records.select("file_name", F.expr("try_cast(value_date AS BIGINT)").alias("value_date"), raw.alias("raw"))
    nested = typed.select("file_name", "value_date", typed_exposure(F.col("raw")).alias("e"))
    return flatten_structs(nested.select("file_name", "value_date", "e._id", "e.Maturity", "e.Product", "e.Tag", "e.Amount", "e.Party"))


def xml_malformed_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposures saved from documents that were cut off or damaged."""
    return recover_exposures(read_table(spark, tables_dir, "xml_docs"))
