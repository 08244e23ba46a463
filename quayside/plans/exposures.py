"""Jobs over the exposure documents (``xml_docs``: file_name, content).

Accepted documents are well formed and carry a ValueDate; a document resent under another name with
identical content counts once (under its smallest file name) in the analytical jobs.  The
conversion jobs (JSON folders, warehouse tables) keep every accepted document, resends included,
as a loader must.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.functions.text import name_key
from quayside.operators.align import flatten_structs
from quayside.operators.dedup import latest_by
from quayside.operators.trees import tree_rollup
from quayside.session import cut_lineage, fresh_table_name, read_table, scratch_dir
from quayside.sinks.files import entity_folder
from quayside.sinks.tables import clustered_by_partition, create_partitioned_table, dynamic_partition_overwrite
from quayside.sources.xml_docs import (
    exposure_elements,
    exposure_scan,
    header_scan,
    limit_elements,
    limit_scan,
    parse_documents,
)

# Output column order of the flattened entities.
FLAT_EXPOSURE = [
    "Maturity", "Product", "Tag", "_id", "Amount__VALUE", "Amount__ccy", "Party_Address", "Party_Id", "Party_Name",
]
TABLE_LIMIT = ["Id", "ParentId", "CounterpartyId", "Cap__ccy", "Cap_Hard", "Cap_Soft"]


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "xml_docs").select("file_name", "content")


def xml_header_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's ValueDate under a one-field schema, and whether it is well formed."""
    return header_scan(_docs(spark, tables_dir))


def xml_exposure_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Exposure element of the well-formed documents as one nested row."""
    return exposure_scan(_docs(spark, tables_dir))


def xml_limit_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Limit element of the well-formed documents as one nested row."""
    return limit_scan(_docs(spark, tables_dir))


def flatten_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested Exposure rows with each top-level struct expanded one level (parent_child names)."""
    return flatten_structs(exposure_scan(_docs(spark, tables_dir)))


# --------------------------------------------------------------------------------------------------
# Conversion: JSON folders and warehouse tables
# --------------------------------------------------------------------------------------------------

def split_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flat, dated Exposure and Limit rows of accepted documents, and the rejected documents.

    Returns (exposures, limits, rejected).  Entity rows carry ``value_date`` (bigint yyyyMMdd) in
    front; rejected rows are (file_name, reason) with reason 'malformed' or 'no_value_date'.
    """
    # Parsed once and materialised: three outputs derive from it, and parsing dominates the cost.
    parsed = cut_lineage(parse_documents(docs), "parsed_docs")
    exposures = exposure_elements(parsed, "accepted").select("value_date", "e.*")
    limits = limit_elements(parsed, "accepted").select("value_date", "l.*")
    rejected = parsed.where(~F.col("accepted")).select(
        "file_name", F.when(~F.col("well_formed"), "malformed").otherwise("no_value_date").alias("reason")
    )
    return flatten_structs(exposures), flatten_structs(limits), rejected


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _staged_dates(spark: SparkSession, folder: str) -> list[str]:
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
    return sorted(n.split("=", 1)[1] for n in names if n.startswith("value_date="))


def convert_to_json(docs: DataFrame, dest: str) -> DataFrame:
    """Write accepted documents' exposures to ``<dest>/exposure_<date>`` and limits to
    ``<dest>/limit_<date>`` as JSON Lines, and rejected documents to ``<dest>/_rejected``.

    Each entity is written by one parallel job partitioned by value date into a staging folder under
    ``dest``; each date's folder is then renamed to its final name (a metadata operation).  All
    target names are checked before the first rename: if one exists, no target is touched.  An
    entity without records on a date gets no folder.  Returns the exposures written, with the value
    date taken from the folder name.
    """
    spark = docs.sparkSession
    exposures, limits, rejected = split_documents(docs)
    stage = f"{dest.rstrip('/')}/_stage-{uuid.uuid4().hex[:12]}"
    clustered_by_partition(exposures, ["value_date"]).write.partitionBy("value_date").json(f"{stage}/exposure")
    clustered_by_partition(limits, ["value_date"]).write.partitionBy("value_date").json(f"{stage}/limit")

    moves = []
    for entity in ("exposure", "limit"):
        for d in _staged_dates(spark, f"{stage}/{entity}"):
            moves.append((f"{stage}/{entity}/value_date={d}", entity_folder(dest, entity, d)))
    fs, dest_root = _fs(spark, dest)
    clashes = [target for _, target in moves if _fs(spark, target)[0].exists(_fs(spark, target)[1])]
    if clashes:
        raise FileExistsError(f"target folders already exist: {clashes}")
    fs.mkdirs(dest_root)
    for source, target in moves:
        sfs, spath = _fs(spark, source)
        if not sfs.rename(spath, _fs(spark, target)[1]):
            raise OSError(f"could not move {source} to {target}")
    fs.delete(_fs(spark, stage)[1], True)
    rejected.write.mode("errorifexists").parquet(f"{dest.rstrip('/')}/_rejected")
    return read_json_exposures(spark, dest, exposures.schema)


def read_json_exposures(spark: SparkSession, dest: str, schema) -> DataFrame:
    """Read back every ``exposure_<date>`` folder with the date as a string column in front (no folder, no rows)."""
    fields = [f for f in schema.fields if f.name != "value_date"]
    folders = f"{dest.rstrip('/')}/exposure_*"
    fs, pattern = _fs(spark, folders)
    if not fs.globStatus(pattern):
        return spark.createDataFrame([], StructType([StructField("value_date", StringType()), *fields])).select("value_date", *FLAT_EXPOSURE)
    rows = spark.read.schema(StructType(fields)).json(folders)
    date = F.regexp_extract(F.col("_metadata.file_path"), r"/exposure_([^/]+)/[^/]*$", 1)
    return rows.select(date.alias("value_date"), *FLAT_EXPOSURE)


def xml_convert_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert all documents to JSON folders per entity and value date; return the exposures written."""
    return convert_to_json(_docs(spark, tables_dir), scratch_dir(spark, "xml_json"))


def convert_to_tables(docs: DataFrame, table_prefix: str) -> DataFrame:
    """Load accepted documents into ``<prefix>_exposure`` and ``<prefix>_limit`` (partition valueDate).

    Only the value dates present in the load are replaced.  Returns the rejected documents.
    """
    spark = docs.sparkSession
    exposures, limits, rejected = split_documents(docs)
    exp_rows = exposures.select(*FLAT_EXPOSURE, F.col("value_date").alias("valueDate"))
    lim_rows = limits.select(*TABLE_LIMIT, F.col("value_date").alias("valueDate"))
    for rows, table in ((exp_rows, f"{table_prefix}_exposure"), (lim_rows, f"{table_prefix}_limit")):
        if not spark.catalog.tableExists(table):
            create_partitioned_table(spark, table, rows.schema, ["valueDate"])
        dynamic_partition_overwrite(rows, table)
    return rejected


def convert_documents(docs: DataFrame, target: str, dest: str) -> DataFrame:
    """Route the conversion: ``target`` 'JSON' writes folders under ``dest``; 'TABLE' (or 'HIVE')
    loads the tables ``<dest>_exposure`` and ``<dest>_limit``.  An unknown target raises before any
    document is read.  Returns the exposures written (JSON) or the rejected documents (tables).
    """
    route = target.strip().upper()
    if route == "JSON":
        return convert_to_json(docs, dest)
    if route in ("TABLE", "HIVE"):
        return convert_to_tables(docs, dest)
    raise ValueError(f"unknown target {target!r}; expected JSON or TABLE")


def xml_convert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all documents into fresh exposure and limit tables; return the limit table read back.

    Rejected documents (malformed or without a ValueDate) are listed in ``<prefix>_rejected``.
    """
    prefix = fresh_table_name("exposure_docs")
    rejected = convert_to_tables(_docs(spark, tables_dir), prefix)
    rejected.write.mode("errorifexists").saveAsTable(f"{prefix}_rejected")
    return spark.table(f"{prefix}_limit")


# --------------------------------------------------------------------------------------------------
# Analytics over accepted, de-duplicated documents
# --------------------------------------------------------------------------------------------------

def distinct_documents(docs: DataFrame) -> DataFrame:
    """Documents with identical content counted once, under the smallest file name, parsed.

    Content is compared through its SHA-256 digest and length, so only 40-byte keys are shuffled,
    never the documents.  Use the element readers with ``rows="accepted"`` on the result.
    """
    keyed = docs.select("file_name", F.sha2("content", 256).alias("__digest"), F.length("content").alias("__len"))
    keep = keyed.groupBy("__digest", "__len").agg(F.min("file_name").alias("file_name")).select("file_name")
    return parse_documents(docs.join(keep, "file_name", "left_semi"))


def exposures_by_party(exposures: DataFrame) -> DataFrame:
    """(value_date, party_id, ccy) -> n_exposures, total_amount from exposure elements (column e)."""
    return exposures.groupBy(
        "value_date", F.col("e.Party.Id").alias("party_id"), F.col("e.Amount._ccy").alias("ccy")
    ).agg(
        F.count(F.lit(1)).alias("n_exposures"),
        F.sum("e.Amount._VALUE").alias("total_amount"),
    )


def exposure_by_counterparty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total exposure per value date, counterparty and currency."""
    return exposures_by_party(exposure_elements(distinct_documents(_docs(spark, tables_dir)), "accepted"))


def limits_per_date(limits: DataFrame) -> DataFrame:
    """Limits distinct by (value_date, Id): smallest parent, largest soft and hard caps."""
    return limits.groupBy("value_date", F.col("l.Id").alias("limit_id")).agg(
        F.min("l.ParentId").alias("parent_id"),
        F.min("l.CounterpartyId").alias("counterparty_id"),
        F.min("l.Cap._ccy").alias("ccy"),
        F.max("l.Cap.Soft").alias("soft"),
        F.max("l.Cap.Hard").alias("hard"),
    ).where(F.col("limit_id").isNotNull())


def limit_usage(exposures: DataFrame, limits: DataFrame) -> DataFrame:
    """Use of each counterparty limit by that date's exposures of the counterparty in the cap currency."""
    lim = limits_per_date(limits)
    parent = lim.select(
        "value_date", F.col("limit_id").alias("parent_id"), F.col("counterparty_id").alias("parent_cp")
    )
    own = lim.join(parent, ["value_date", "parent_id"], "left").where(
        F.col("counterparty_id").isNotNull()
        & (F.col("parent_cp").isNull() | (F.col("parent_cp") != F.col("counterparty_id")))
    )
    used = exposures_by_party(exposures).select(
        "value_date", F.col("party_id").alias("counterparty_id"), "ccy", F.col("total_amount").alias("used")
    )
    j = own.join(used, ["value_date", "counterparty_id", "ccy"], "left")
    exposure = F.coalesce(F.col("used"), F.lit(0.0))
    status = F.when(exposure > F.col("hard"), "breach").when(exposure > F.col("soft"), "warning").otherwise("ok")
    return j.select(
        "value_date", "limit_id", "counterparty_id", "soft", "hard", exposure.alias("exposure"),
        F.try_divide(exposure, F.col("hard")).alias("utilization"), status.alias("status"),
    )


def limit_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value date and counterparty limit: exposure used, utilization and breach status."""
    parsed = cut_lineage(distinct_documents(_docs(spark, tables_dir)), "distinct_docs")
    return limit_usage(exposure_elements(parsed, "accepted"), limit_elements(parsed, "accepted"))


def exposure_deltas(exposures: DataFrame) -> DataFrame:
    """Per exposure and value date: amount, previous reported date and amount, and the change."""
    rows = exposures.select(
        F.col("e._id").alias("exposure_id"), "value_date", "file_name", "pos",
        F.col("e.Amount._VALUE").alias("amount"),
    ).where(F.col("exposure_id").isNotNull())
    latest = latest_by(rows, key=["exposure_id", "value_date"], order=["file_name", "pos"])
    w = Window.partitionBy("exposure_id").orderBy("value_date")
    out = latest.select(
        "exposure_id", "value_date", "amount",
        F.lag("value_date").over(w).alias("prev_value_date"),
        F.lag("amount").over(w).alias("prev_amount"),
    )
    return out.withColumn("delta", F.col("amount") - F.col("prev_amount"))


def exposure_date_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each exposure, the change in amount since the previous value date it was reported on."""
    return exposure_deltas(exposure_elements(distinct_documents(_docs(spark, tables_dir)), "accepted"))


def limit_tree_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every limit placed in its tree per value date: root, depth and number of descendants."""
    lim = limits_per_date(limit_elements(distinct_documents(_docs(spark, tables_dir)), "accepted"))
    placed = tree_rollup(lim.select("value_date", "limit_id", "parent_id"), ["value_date"], "limit_id", "parent_id")
    return placed.select("value_date", "limit_id", F.col("root").alias("root_id"), "depth", "n_descendants")


def party_check(exposures: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Status of each exposure's party against the counterparty master.

    'no_party' (no Party Id), 'unknown_party' (no such counterparty), 'name_mismatch' (names differ
    after NFC normalisation, trimming, collapsing white space and case folding), else 'ok'.  Name keys
    are computed once per distinct name, not per exposure.
    """
    rows = exposures.select(
        "file_name", F.col("e._id").alias("exposure_id"), F.col("e.Party.Id").alias("party_id"),
        F.col("e.Party.Name").alias("party_name"),
    )
    master = counterparties.select(F.col("counterparty_id").alias("party_id"), "legal_name")
    # Materialised once: the rows feed both the distinct-name keys and the final joins.
    j = cut_lineage(rows.join(master, "party_id", "left"), "party_check")
    names = j.select(F.col("party_name").alias("n")).union(j.select(F.col("legal_name").alias("n"))).distinct()
    keys = names.where(F.col("n").isNotNull()).select("n", name_key("n").alias("k"))
    j = j.join(keys.select(F.col("n").alias("party_name"), F.col("k").alias("party_key")), "party_name", "left")
    j = j.join(keys.select(F.col("n").alias("legal_name"), F.col("k").alias("legal_key")), "legal_name", "left")
    status = (
        F.when(F.col("party_id").isNull(), "no_party")
        .when(F.col("legal_name").isNull(), "unknown_party")
        .when(~F.col("party_key").eqNullSafe(F.col("legal_key")), "name_mismatch")
        .otherwise("ok")
    )
    return j.select("file_name", "exposure_id", "party_id", status.alias("status"))


def exposure_party_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exposure's party checked against the counterparty master."""
    exposures = exposure_elements(distinct_documents(_docs(spark, tables_dir)), "accepted")
    return party_check(exposures, read_table(spark, tables_dir, "src_counterparty"))


def breach_streaks(usage: DataFrame) -> DataFrame:
    """For each breached (value_date, limit): when the current run of breaches began and its length.

    A run is a sequence of consecutive value dates *on which the limit is reported* with status
    'breach'.  Islands are found with the difference of two row numbers per limit (each limit has at
    most one row per value date, so its window stays small).
    """
    w_all = Window.partitionBy("limit_id").orderBy("value_date")
    w_status = Window.partitionBy("limit_id", "status").orderBy("value_date")
    marked = usage.select(
        "value_date", "limit_id", "counterparty_id", "status", "exposure", "hard",
        (F.row_number().over(w_all) - F.row_number().over(w_status)).alias("__island"),
    ).where(F.col("status") == "breach")
    w_run = Window.partitionBy("limit_id", "__island").orderBy("value_date")
    return marked.select(
        "value_date", "limit_id", "counterparty_id", "exposure", "hard",
        F.min("value_date").over(w_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("streak_start"),
        F.row_number().over(w_run).alias("streak_dates"),
    )


def limit_breach_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per breached counterparty limit and value date: start and length of its current breach run."""
    return breach_streaks(limit_utilization(spark, tables_dir))


def concentration(by_party: DataFrame, top: int = 10) -> DataFrame:
    """Per value date and currency: counterparties, total exposure, and the share of the ``top`` largest.

    Input is ``exposures_by_party`` output; exposures without a party or an amount are left out.
    Counterparties rank by exposure (descending, ties to the smaller id) within their date and
    currency - one row per counterparty, so each window holds at most the counterparty master.
    """
    rows = by_party.where(F.col("party_id").isNotNull() & F.col("total_amount").isNotNull())
    w = Window.partitionBy("value_date", "ccy").orderBy(F.col("total_amount").desc(), F.col("party_id"))
    ranked = rows.withColumn("__rank", F.row_number().over(w))
    agg = ranked.groupBy("value_date", "ccy").agg(
        F.count(F.lit(1)).alias("n_counterparties"),
        F.sum("total_amount").alias("total_exposure"),
        F.sum(F.when(F.col("__rank") <= top, F.col("total_amount"))).alias("top_exposure"),
    )
    share = F.when(F.col("total_exposure") != 0, F.col("top_exposure") / F.col("total_exposure"))
    return agg.select("value_date", "ccy", "n_counterparties", "total_exposure", "top_exposure",
                      share.alias("top_share"))


def exposure_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value date and currency, how much of the exposure the ten largest counterparties hold."""
    by_party = exposures_by_party(exposure_elements(distinct_documents(_docs(spark, tables_dir)), "accepted"))
    return concentration(by_party)
