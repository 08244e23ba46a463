"""Exposure seen across feeds: headroom, limit trees, connected groups, past ratings, one row per counterparty.

All jobs start from the accepted exposure documents, each distinct content once (see ``plans.exposures``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.asof import asof_join
from quayside.operators.sql import sql_over_views
from quayside.operators.trees import subtree_values
from quayside.plans.credit_events import contract_groups, latest_events, resolve_parties, typed_records
from quayside.plans.exposures import (
    distinct_documents,
    exposures_by_party,
    limit_usage,
    limits_per_date,
    xml_convert_json,
    xml_convert_table,
)
from quayside.session import cut_lineage, read_table
from quayside.sources.xml_docs import exposure_elements, limit_elements


def _elements(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Exposure and limit elements of the accepted documents, from one parse."""
    docs = read_table(spark, tables_dir, "xml_docs").select("file_name", "content")
    parsed = cut_lineage(distinct_documents(docs), "distinct_docs")
    return exposure_elements(parsed, "accepted"), limit_elements(parsed, "accepted")


def _hard_caps(limits: DataFrame) -> DataFrame:
    """Limits with a hard cap in a currency: value_date, limit_id, counterparty_id, ccy, hard."""
    caps = limits.select(
        "value_date", F.col("l.Id").alias("limit_id"), F.col("l.CounterpartyId").alias("counterparty_id"),
        F.col("l.Cap._ccy").alias("ccy"), F.col("l.Cap.Hard").alias("hard"),
    )
    return caps.where("ccy is not null and hard is not null")


def _used(exposures: DataFrame) -> DataFrame:
    """Exposure per value date, counterparty and currency, as (value_date, counterparty_id, ccy, used)."""
    return exposures_by_party(exposures).select(
        "value_date", F.col("party_id").alias("counterparty_id"), "ccy", F.col("total_amount").alias("used")
    )


def limit_headroom(exposures: DataFrame, limits: DataFrame) -> DataFrame:
    """Per value date, counterparty and currency: exposure, and the smallest hard cap less the exposure."""
    keys = ["value_date", "counterparty_id", "ccy"]
    caps = _hard_caps(limits).where("counterparty_id is not null")
    # A limit reported several times on a date counts once, with its largest cap.
    tightest = caps.groupBy(*keys, "limit_id").agg(F.max("hard").alias("hard")).groupBy(*keys).agg(F.min("hard").alias("hard"))
    exposure = F.coalesce("used", F.lit(0.0))
    return tightest.join(_used(exposures), keys, "left").select(
        *keys, exposure.alias("exposure"), (F.col("hard") - exposure).alias("headroom")
    )


def limit_headroom_by_counterparty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more exposure each counterparty may take on before one of its limits is exceeded."""
    return limit_headroom(*_elements(spark, tables_dir))


def tree_exposure(exposures: DataFrame, limits: DataFrame) -> DataFrame:
    """Per value date, limit and currency: exposure of all counterparties at or below it in its tree, and its hard cap."""
    nodes = cut_lineage(limits_per_date(limits).select("value_date", "limit_id", "parent_id"), "limit_nodes")
    named = limits.select("value_date", F.col("l.Id").alias("limit_id"), F.col("l.CounterpartyId").alias("counterparty_id"))
    named = named.where("limit_id is not null and counterparty_id is not null")
    covered = subtree_values(nodes, named, ["value_date"], "limit_id", "parent_id", "counterparty_id")
    number = covered.groupBy("value_date", "limit_id").agg(F.count("*").alias("n_counterparties"))
    used = covered.join(_used(exposures), ["value_date", "counterparty_id"]).groupBy("value_date", "limit_id", "ccy").agg(F.sum("used").alias("used"))
    caps = _hard_caps(limits).where("limit_id is not null").groupBy("value_date", "limit_id", "ccy").agg(F.max("hard").alias("hard"))
    joined = caps.join(number, ["value_date", "limit_id"], "left").join(used, ["value_date", "limit_id", "ccy"], "left")
    exposure = F.coalesce("used", F.lit(0.0))
    return joined.select(
        "value_date", "limit_id", "ccy", "hard", F.coalesce("n_counterparties", F.lit(0)).alias("n_counterparties"),
        exposure.alias("exposure"), (exposure > F.col("hard")).alias("exceeded"),
    )


def limit_tree_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group limits checked against the exposure of everyone below them."""
    return tree_exposure(*_elements(spark, tables_dir))


def connected_party_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value date and currency, exposure to each group of counterparties connected through contracts.

    Counterparties are connected when their parties in the event feed share contracts, directly or through
    others, known or not.  A group goes by its smallest counterparty_id; a counterparty without connections
    is its own group.
    """
    typed = cut_lineage(typed_records(read_table(spark, tables_dir, "feed_lines")), "typed_records")
    known = resolve_parties(typed, read_table(spark, tables_dir, "src_counterparty")).where("counterparty_id is not null")
    # Parties and their groups grow with the feed, so they are shuffled and never broadcast through the driver.
    members = known.join(contract_groups(typed).hint("merge"), ["bank_code", "local_party_id"]).select("counterparty_id", F.col("group_id").alias("contracts"))
    members = cut_lineage(members.distinct(), "group_members")
    heads = members.groupBy("contracts").agg(F.min("counterparty_id").alias("group_id"))
    groups = members.join(heads.hint("merge"), "contracts").groupBy("counterparty_id").agg(F.min("group_id").alias("group_id"))
    exposures = exposures_by_party(_elements(spark, tables_dir)[0]).withColumnRenamed("party_id", "counterparty_id")
    joined = exposures.join(groups.hint("merge"), "counterparty_id", "left")
    return joined.groupBy("value_date", F.coalesce("group_id", "counterparty_id").alias("group_id"), "ccy").agg(
        F.count("counterparty_id").alias("n_counterparties"),
        F.sum("n_exposures").alias("n_exposures"),
        F.sum("total_amount").alias("total_amount"),
    )


def exposure_by_rating_at_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value date, rating and currency: exposure, with ratings as the warehouse knew them on that date.

    A rating is that of the counterparty's latest load at or before the value date, also if it is null there,
    so later loads never change a past report.
    """
    by_party = exposures_by_party(_elements(spark, tables_dir)[0]).withColumnRenamed("party_id", "counterparty_id")
    loads = read_table(spark, tables_dir, "wh_counterparty").select(
        "counterparty_id", F.expr("try_cast(load_date AS BIGINT)").alias("value_date"), "rating"
    )
    # A counterparty has few loads and dates, so its timeline needs no slices.
    rated = asof_join(by_party, loads, key="counterparty_id", time="value_date", right_cols=["rating"], tie="rating", bucket_ms=None)
    return rated.groupBy("value_date", "rating", "ccy").agg(
        F.sum("n_exposures").alias("n_exposures"), F.sum("total_amount").alias("total_amount")
    )


def counterparty_risk_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per master counterparty: its latest exposures, breached limits and disputed credit events."""
    master = read_table(spark, tables_dir, "src_counterparty")
    exposures, limits = _elements(spark, tables_dir)
    reported = exposures.select("value_date", F.col("e.Party.Id").alias("counterparty_id"), F.col("e._id").alias("id")).where("counterparty_id is not null")
    per_date = reported.groupBy("counterparty_id", "value_date").agg(F.count_distinct("id").alias("n"))
    latest = per_date.groupBy("counterparty_id").agg(F.max("value_date").alias("last_value_date"), F.max_by("n", "value_date").alias("n_exposures"))
    breaches = limit_usage(exposures, limits).where("status = 'breach'").groupBy("counterparty_id", F.col("value_date").alias("last_value_date"))
    breaches = breaches.agg(F.count("*").alias("n_breaches"))

    typed = cut_lineage(typed_records(read_table(spark, tables_dir, "feed_lines")), "typed_records")
    parties = resolve_parties(typed, master).where("counterparty_id is not null").drop("n_records")
    disputed = F.when(F.col("disputed"), F.col("amount"))
    events = latest_events(typed).join(parties, ["bank_code", "local_party_id"]).groupBy("counterparty_id").agg(
        F.count("*").alias("n_events"), F.count_if("disputed").alias("n_disputed"), F.sum(disputed).alias("disputed_amount")
    )
    joined = master.select("counterparty_id").join(latest, "counterparty_id", "left")
    joined = joined.join(breaches, ["counterparty_id", "last_value_date"], "left").join(events, "counterparty_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return joined.select(
        "counterparty_id", "last_value_date", *map(count, ["n_exposures", "n_breaches", "n_events", "n_disputed"]),
        F.coalesce("disputed_amount", F.lit(0)).cast("decimal(38,2)").alias("disputed_amount"),
    )


UNCOVERED_EXPOSURES = """
SELECT CAST(value_date AS BIGINT) AS value_date, Party_Id AS party_id, Amount__ccy AS ccy, count(DISTINCT _id) AS n_exposures
FROM tmp_exposure e
WHERE value_date IS NOT NULL AND Party_Id IS NOT NULL AND Amount__ccy IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tmp_limit l WHERE l.valueDate = CAST(e.value_date AS BIGINT)
                    AND l.CounterpartyId = e.Party_Id AND l.Cap__ccy = e.Amount__ccy)
GROUP BY ALL
"""


def exposures_without_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposures that no limit covers, selected by a SQL text over the two converted tables."""
    tables = {"tmp_exposure": xml_convert_json(spark, tables_dir), "tmp_limit": xml_convert_table(spark, tables_dir)}
    return sql_over_views(spark, UNCOVERED_EXPOSURES, tables)
