"""Counterparty master data: schema drift, change capture, merges and warehouse writes.

``src_counterparty`` is the source system's table; ``wh_counterparty`` its older warehouse copy,
partitioned by ``load_date`` (a key can sit in several loads).  ``column_catalog`` holds captured
column lists of many source/target table pairs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.align import align_to_schema
from quayside.operators.cdc import change_capture, merge_by_key
from quayside.operators.dedup import latest_by
from quayside.operators.drift import capture_history, drift_report, latest_capture, table_drift
from quayside.session import cut_lineage, fresh_table_name, read_table, scratch_dir
from quayside.sinks.files import JSON_TIMESTAMP_FORMAT, write_json_folder
from quayside.sinks.tables import create_table_as_select, delimited_table_sink, static_partition_overwrite
from quayside.sources.catalog import column_list, limit_probe

log = logging.getLogger(__name__)

# Columns compared by change capture, in report order.
COUNTERPARTY_COMPARED = ["local_party_id", "bank_code", "legal_name", "country", "sector", "rating", "credit_limit"]


def _src(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "src_counterparty")


def _wh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wh_counterparty")


# --------------------------------------------------------------------------------------------------
# Drift
# --------------------------------------------------------------------------------------------------

SCHEMA_DRIFT_REPORT_SQL = """
WITH latest AS (SELECT pair_name, max(captured_at) AS captured_at FROM column_catalog GROUP BY pair_name),
c AS (SELECT DISTINCT c.* FROM column_catalog c JOIN latest USING (pair_name, captured_at)),
n AS (SELECT pair_name, side, lower(regexp_replace(column_name, '^\\s+|\\s+$', '', 'g')) AS column_name,
             lower(regexp_replace(data_type, '\\s+', '', 'g')) AS data_type, ordinal FROM c),
s AS (SELECT pair_name, column_name, arg_min(data_type, ordinal) AS source_type, min(ordinal) AS source_pos
      FROM n WHERE side = 'source' GROUP BY ALL),
t AS (SELECT pair_name, column_name, arg_min(data_type, ordinal) AS target_type, min(ordinal) AS target_pos
      FROM n WHERE side = 'target' GROUP BY ALL)
SELECT coalesce(s.pair_name, t.pair_name) AS pair_name, coalesce(s.column_name, t.column_name) AS column_name,
       source_type, target_type, CAST(source_pos AS INTEGER) AS source_pos, CAST(target_pos AS INTEGER) AS target_pos,
       CASE WHEN t.column_name IS NULL THEN 'missing_in_target'
            WHEN s.column_name IS NULL THEN 'missing_in_source'
            WHEN source_type <> target_type THEN 'type_changed'
            WHEN source_pos <> target_pos THEN 'moved'
            ELSE 'match' END AS status
FROM s FULL JOIN t ON s.pair_name = t.pair_name AND s.column_name = t.column_name
"""


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table pair and column: source and target type and position, and the drift status."""
    return drift_report(latest_capture(read_table(spark, tables_dir, "column_catalog")))


DRIFT_CAPTURE_HISTORY_SQL = """
SELECT pair_name, side, lower(regexp_replace(column_name, '^\\s+|\\s+$', '', 'g')) AS column_name,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(DISTINCT captured_at) AS n_captures
FROM column_catalog GROUP BY ALL
"""


def drift_capture_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, side and column: when it was first and last seen, and in how many captures."""
    return capture_history(read_table(spark, tables_dir, "column_catalog"))


def table_column_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the source counterparty table and of its warehouse copy, one row per column."""
    return column_list(spark, {"source": _src(spark, tables_dir), "target": _wh(spark, tables_dir)})


def counterparty_table_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the source counterparty table or its warehouse copy: drift status and rows with a value."""
    return table_drift(_src(spark, tables_dir), _wh(spark, tables_dir))


# --------------------------------------------------------------------------------------------------
# Change capture and merge
# --------------------------------------------------------------------------------------------------

def latest_warehouse_rows(wh: DataFrame) -> DataFrame:
    """Per counterparty, its row from the greatest load_date."""
    return latest_by(wh, key=["counterparty_id"], order=["load_date"])


COUNTERPARTY_CHANGE_CAPTURE_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY counterparty_id ORDER BY load_date DESC) AS rn
                          FROM wh_counterparty) WHERE rn = 1),
j AS (
  SELECT coalesce(s.counterparty_id, w.counterparty_id) AS counterparty_id,
         s.counterparty_id IS NOT NULL AS in_s, w.counterparty_id IS NOT NULL AS in_w,
         list_filter([
           CASE WHEN s.local_party_id IS DISTINCT FROM w.local_party_id THEN 'local_party_id' END,
           CASE WHEN s.bank_code IS DISTINCT FROM w.bank_code THEN 'bank_code' END,
           CASE WHEN s.legal_name IS DISTINCT FROM w.legal_name THEN 'legal_name' END,
           CASE WHEN s.country IS DISTINCT FROM w.country THEN 'country' END,
           CASE WHEN s.sector IS DISTINCT FROM w.sector THEN 'sector' END,
           CASE WHEN s.rating IS DISTINCT FROM w.rating THEN 'rating' END,
           CASE WHEN CAST(s.credit_limit AS DOUBLE) IS DISTINCT FROM w.credit_limit THEN 'credit_limit' END],
           lambda x: x IS NOT NULL) AS diffs
  FROM src_counterparty s FULL JOIN w ON s.counterparty_id = w.counterparty_id)
SELECT counterparty_id,
       CASE WHEN NOT in_w THEN 'inserted' WHEN NOT in_s THEN 'deleted'
            WHEN len(diffs) > 0 THEN 'updated' ELSE 'unchanged' END AS change,
       CASE WHEN in_s AND in_w THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j
"""


def counterparty_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counterparty key classified as inserted, updated, deleted or unchanged, with changed columns."""
    return change_capture(
        _src(spark, tables_dir), latest_warehouse_rows(_wh(spark, tables_dir)), "counterparty_id",
        COUNTERPARTY_COMPARED, casts={"credit_limit": "double"},
    )


KEYED_COUNTERPARTY_COLUMNS = [
    "counterparty_id", "local_party_id", "bank_code", "legal_name", "country", "sector", "rating",
    "credit_limit", "updated_at",
]


def upsert_counterparties(spark: SparkSession, table: str, source: DataFrame) -> DataFrame:
    """Merge ``source`` into the keyed table ``table`` and rewrite it; returns the table read back.

    The merged rows are materialised in the shared checkpoint folder before the table is
    overwritten, since a table cannot be rewritten while the same job still reads it.
    """
    target = spark.table(table)
    merged = cut_lineage(merge_by_key(target, source, "counterparty_id"), "counterparty_merge")
    merged.select(*target.columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


COUNTERPARTY_UPSERT_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY counterparty_id ORDER BY load_date DESC) AS rn
                          FROM wh_counterparty) WHERE rn = 1)
SELECT coalesce(s.counterparty_id, w.counterparty_id) AS counterparty_id,
       CASE WHEN s.counterparty_id IS NOT NULL THEN s.local_party_id ELSE w.local_party_id END AS local_party_id,
       CASE WHEN s.counterparty_id IS NOT NULL THEN s.bank_code ELSE w.bank_code END AS bank_code,
       CASE WHEN s.counterparty_id IS NOT NULL THEN s.legal_name ELSE w.legal_name END AS legal_name,
       CASE WHEN s.counterparty_id IS NOT NULL THEN s.country ELSE w.country END AS country,
       CASE WHEN s.counterparty_id IS NOT NULL THEN s.sector ELSE w.sector END AS sector,
       CASE WHEN s.counterparty_id IS NOT NULL THEN s.rating ELSE w.rating END AS rating,
       CASE WHEN s.counterparty_id IS NOT NULL THEN CAST(s.credit_limit AS DOUBLE) ELSE w.credit_limit END AS credit_limit,
       CASE WHEN s.counterparty_id IS NOT NULL THEN s.updated_at ELSE w.updated_at END AS updated_at,
       s.counterparty_id IS NOT NULL AS in_source
FROM src_counterparty s FULL JOIN w ON s.counterparty_id = w.counterparty_id
"""


# --------------------------------------------------------------------------------------------------
# Alignment, schema evolution and writes
# --------------------------------------------------------------------------------------------------

NULL_PAD_ALIGN_SQL = """
SELECT counterparty_id, local_party_id, bank_code, legal_name, country, sector, rating,
       CAST(credit_limit AS DOUBLE) AS credit_limit, updated_at, CAST(NULL AS VARCHAR) AS load_date
FROM src_counterparty
"""


def null_pad_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source counterparties projected onto the warehouse column list; extra source columns reported."""
    aligned, extra = align_to_schema(_src(spark, tables_dir), _wh(spark, tables_dir).schema)
    if extra:
        log.warning("source columns without a warehouse column (not loaded): %s", ", ".join(extra))
    return aligned


def evolve_and_load(source: DataFrame, table: str, partition: dict[str, object]) -> DataFrame:
    """Bring ``table`` in line with ``source`` and load the source rows into one partition.

    Source columns missing from the table are added (with the source type, before the partition
    columns); no column is ever dropped; a column whose type differs keeps the table's type and the
    values are converted.  The partition is then replaced with the source rows, matched by name.
    Names that differ only in case are one column.
    Returns the report: column_name, action ('added' / 'type_kept'), source_type, target_type.
    A second run with the same source adds nothing.
    """
    spark = source.sparkSession
    target = {f.name.lower(): f for f in spark.table(table).schema.fields}
    source = source.toDF(*[target[c.lower()].name if c.lower() in target else c for c in source.columns])
    report = []
    added = []
    for f in source.schema.fields:
        if f.name in partition:
            continue
        known = target.get(f.name.lower())
        if known is None:
            added.append(f)
            report.append((f.name, "added", f.dataType.simpleString(), None))
        elif known.dataType != f.dataType:
            report.append((f.name, "type_kept", f.dataType.simpleString(), known.dataType.simpleString()))
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
    static_partition_overwrite(source, table, partition)
    return spark.createDataFrame(
        report, "column_name string, action string, source_type string, target_type string"
    )


SRC_COUNTERPARTY_SQL = "SELECT * FROM src_counterparty"

JSON_SINK_DATE = "20240329"


def json_sink(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Write source counterparties to ``<dest>/counterparty_20240329`` as JSON Lines; read it back."""
    src = _src(spark, tables_dir)
    dest = scratch_dir(spark, "json_sink")
    path = write_json_folder(src, dest, "counterparty", JSON_SINK_DATE, single_file=single_file)
    return spark.read.schema(src.schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


DELIMITED_TABLE_SINK_SQL = """
SELECT counterparty_id, nullif(local_party_id, '') AS local_party_id, nullif(bank_code, '') AS bank_code,
       nullif(legal_name, '') AS legal_name, nullif(country, '') AS country, nullif(sector, '') AS sector,
       nullif(rating, '') AS rating, credit_limit, nullif(lei, '') AS lei, is_active, created_at, updated_at
FROM src_counterparty
"""


def delimited_counterparty_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store source counterparties as a tab-separated text table; return it read back."""
    return delimited_table_sink(_src(spark, tables_dir), fresh_table_name("counterparty_tsv"))


WH_COUNTERPARTY_SQL = "SELECT * FROM wh_counterparty"


def create_counterparty_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a new warehouse table from all warehouse counterparty rows, partitioned by load_date."""
    return create_table_as_select(_wh(spark, tables_dir), fresh_table_name("counterparty_ctas"), ["load_date"])


LIMIT_PROBE_SQL = "SELECT * FROM wh_counterparty ORDER BY counterparty_id, load_date LIMIT 1"


def counterparty_limit_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse counterparty row with the smallest id (then load_date): the table's shape."""
    return limit_probe(_wh(spark, tables_dir), ["counterparty_id", "load_date"])


COUNTERPARTY_VERSIONS_SQL = """
WITH w AS (SELECT DISTINCT * FROM wh_counterparty),
h AS (SELECT *, md5(concat_ws('|', coalesce(local_party_id, '~'), coalesce(bank_code, '~'),
                              coalesce(legal_name, '~'), coalesce(country, '~'), coalesce(sector, '~'),
                              coalesce(rating, '~'), coalesce(CAST(credit_limit AS VARCHAR), '~'))) AS v FROM w),
c AS (SELECT *, CASE WHEN v IS DISTINCT FROM lag(v) OVER (PARTITION BY counterparty_id ORDER BY load_date)
                     THEN 1 ELSE 0 END AS starts FROM h),
g AS (SELECT *, sum(starts) OVER (PARTITION BY counterparty_id ORDER BY load_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM c),
r AS (SELECT counterparty_id, version, min(load_date) AS valid_from, count(*) AS n_loads,
             any_value(local_party_id) AS local_party_id, any_value(bank_code) AS bank_code,
             any_value(legal_name) AS legal_name, any_value(country) AS country, any_value(sector) AS sector,
             any_value(rating) AS rating, any_value(credit_limit) AS credit_limit
      FROM g GROUP BY counterparty_id, version)
SELECT counterparty_id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY counterparty_id ORDER BY version) AS valid_to, n_loads,
       local_party_id, bank_code, legal_name, country, sector, rating, credit_limit
FROM r
"""


def version_history(wh: DataFrame, key: str, order: str, tracked: list[str]) -> DataFrame:
    """Validity intervals of each distinct version of every key across ordered loads.

    Consecutive loads with equal ``tracked`` values (nulls equal) form one version; ``valid_to`` is the
    next version's first load, null for the current one.  The window runs per key, whose rows are
    bounded by the number of loads.
    """
    rows = wh.select(key, order, *tracked).distinct()
    w = Window.partitionBy(key).orderBy(order)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = F.when(F.lag(order).over(w).isNull() | ~same, 1).otherwise(0)
    marked = rows.withColumn("__starts", starts)
    numbered = marked.withColumn(
        "version", F.sum("__starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    versions = numbered.groupBy(key, "version").agg(
        F.min(order).alias("valid_from"),
        F.count(F.lit(1)).alias("n_loads"),
        *[F.first(c).alias(c) for c in tracked],
    )
    wv = Window.partitionBy(key).orderBy("version")
    return versions.select(
        key, "version", "valid_from", F.lead("valid_from").over(wv).alias("valid_to"), "n_loads", *tracked
    )


def counterparty_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counterparty, each distinct version in the warehouse loads with the loads it was valid for."""
    tracked = ["local_party_id", "bank_code", "legal_name", "country", "sector", "rating", "credit_limit"]
    return version_history(_wh(spark, tables_dir), "counterparty_id", "load_date", tracked)
