"""Jobs over the banks' fixed-width credit-event files.

Input is the line table ``feed_lines(file_name, line_no, line)``: each file is one bank's snapshot of
its events on one date, framed by a header and a trailer.  Records are cut by
``EVENT_RECORD_LAYOUT`` with built-in ``substring`` expressions, validated by column rules, typed,
and then summarised.  Derived jobs (latest state, counts, disputes, party resolution) all start from
the typed load, so every rule lives in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.layout import (
    EVENT_RECORD_LAYOUT,
    EVENT_RECORD_LENGTH,
    layout_fields,
    slice_columns,
    strip_cr,
)
from quayside.functions.validation import blank_to_null, is_blank_of_width, is_calendar_date, is_decimal_text
from quayside.operators.components import bipartite_components
from quayside.operators.dedup import latest_by
from quayside.operators.framing import header_trailer_trim, load_audit
from quayside.session import fresh_table_name, read_table, scratch_dir
from quayside.sinks.files import write_by_outcome
from quayside.sinks.tables import create_partitioned_table, dynamic_partition_overwrite
from quayside.sources.fixed_width import fixed_width_scan, read_feed_files

RECORD_FIELDS = layout_fields(EVENT_RECORD_LAYOUT)
# Warehouse column order: every field, with the partition column (snapshot_date) last.
WAREHOUSE_FIELDS = [f for f in RECORD_FIELDS if f != "snapshot_date"] + ["snapshot_date"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines").select("file_name", "line_no", "line")


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line (headers and trailers included) cut into the 16 record fields."""
    return fixed_width_scan(_lines(spark, tables_dir))


def feed_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line except the first and the last of its file, unchanged."""
    return header_trailer_trim(_lines(spark, tables_dir))


def feed_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: header, record count, first record's snapshot date and trailer check."""
    return load_audit(_lines(spark, tables_dir))


def event_records(lines: DataFrame, layout=EVENT_RECORD_LAYOUT) -> DataFrame:
    """Record lines (first and last line of each file dropped) cut by the layout, untrimmed."""
    return fixed_width_scan(header_trailer_trim(lines), layout)


def ingest_event_files(
    lines: DataFrame, table: str, layout=EVENT_RECORD_LAYOUT, partition: str = "snapshot_date"
) -> DataFrame:
    """Load framed fixed-width files into ``table`` (partitioned by ``partition``), replacing only the
    partition values present in the load.  Returns the per-file load audit.

    ``lines`` is (file_name, line_no, line).  The table is created when it does not exist, with the
    layout's fields in order and the partition field last.  Files without records add nothing; a rerun
    of the same load leaves the table as it was after the first run.
    """
    spark = lines.sparkSession
    fields = [name for name, _, _ in layout]
    if partition not in fields:
        raise ValueError(f"partition field {partition!r} is not in the layout")
    span = next((start, end) for name, start, end in layout if name == partition)
    records = event_records(lines, layout).select(*[f for f in fields if f != partition], partition)
    if not spark.catalog.tableExists(table):
        create_partitioned_table(spark, table, records.schema, [partition])
    dynamic_partition_overwrite(records, table)
    return load_audit(lines, partition_span=span)


def ingest_feed_folder(
    spark: SparkSession, path: str, table: str, layout=EVENT_RECORD_LAYOUT, partition: str = "snapshot_date",
    encodings: DataFrame | None = None,
) -> DataFrame:
    """Load a folder of framed fixed-width files (see ``ingest_event_files``); returns the audit.

    Files are UTF-8 unless ``encodings`` (file_name, encoding) names another one for them.
    """
    return ingest_event_files(read_feed_files(spark, path, encodings=encodings), table, layout, partition)


def fixed_width_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all event files into a fresh warehouse table and return the table read back.

    The load audit is stored next to it as ``<table>_audit``.
    """
    table = fresh_table_name("credit_events")
    audit = ingest_event_files(_lines(spark, tables_dir), table)
    audit.write.mode("errorifexists").saveAsTable(f"{table}_audit")
    return read_event_table(spark, table)


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the event warehouse table.

    A record cut short before its snapshot date has an empty partition value, which the warehouse
    stores in its default (null) partition.  Record fields are never null, so a null partition value
    is read back as the empty string it was written from.
    """
    t = spark.table(table)
    return t.withColumn("snapshot_date", F.coalesce(F.col("snapshot_date"), F.lit("")))


# Reasons a record is set aside before the typed load, in the order they are tested.
QUARANTINE_REASONS = ["bad_length", "bad_date", "bad_amount", "bad_flag"]
AMOUNT_TYPE = "decimal(19,2)"


def quarantine_reason(records: DataFrame) -> DataFrame:
    """Records (file_name, line_no, line) with the fields cut and a ``reason``: first failed rule or 'ok'."""
    clean = records.select("file_name", "line_no", strip_cr("line").alias("line"))
    cut = clean.select("file_name", "line_no", "line", *slice_columns("line", EVENT_RECORD_LAYOUT))
    reason = (
        F.when(F.length("line") != EVENT_RECORD_LENGTH, "bad_length")
        .when(
            ~is_calendar_date("opened_date") | ~is_calendar_date("snapshot_date")
            | ~(is_blank_of_width("closed_date", 8) | is_calendar_date("closed_date")),
            "bad_date",
        )
        .when(~is_decimal_text("amount"), "bad_amount")
        .when(~F.col("technical_flag").isin("0", "1") | ~F.col("dispute_flag").isin("O", "N"), "bad_flag")
        .otherwise("ok")
    )
    return cut.withColumn("reason", F.coalesce(reason, F.lit("bad_flag")))


def fixed_width_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every record, write quarantined and accepted records apart, return the reasons."""
    checked = quarantine_reason(header_trailer_trim(_lines(spark, tables_dir))).select("file_name", "line_no", "line", "reason")
    out = scratch_dir(spark, "feed_quarantine")
    write_by_outcome(checked, out)
    return spark.read.schema(checked.schema).parquet(out).select("file_name", "line_no", "reason")


TEXT_FIELDS = [
    "record_id", "bank_code", "local_party_id", "event_id", "event_code", "event_subcode", "event_comment",
    "issuing_bank_code", "event_status",
]


def typed_records(lines: DataFrame) -> DataFrame:
    """Valid records converted to warehouse types.

    Text is space-trimmed (empty becomes null), dates parse as yyyyMMdd (a blank closed date is null),
    the flags become booleans (technical '1', disputed 'O') and the amount a decimal(19,2), null if it has
    more digits than that.
    """
    checked = quarantine_reason(header_trailer_trim(lines)).where(F.col("reason") == "ok")
    return checked.select(
        "file_name", "line_no",
        *[blank_to_null(c).alias(c) for c in TEXT_FIELDS],
        F.to_date("opened_date", "yyyyMMdd").alias("opened_date"),
        F.to_date("snapshot_date", "yyyyMMdd").alias("snapshot_date"),
        F.when(~is_blank_of_width("closed_date", 8), F.to_date("closed_date", "yyyyMMdd")).alias("closed_date"),
        (F.col("technical_flag") == "1").alias("technical"),
        (F.col("dispute_flag") == "O").alias("disputed"),
        blank_to_null("contract_id").alias("contract_id"),
        F.trim("amount").try_cast(AMOUNT_TYPE).alias("amount"),
    )


def fixed_width_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with typed columns, identified by file_name and line_no."""
    return typed_records(_lines(spark, tables_dir))


LATEST_COLUMNS = [
    "event_id", "bank_code", "local_party_id", "event_code", "event_status", "opened_date", "snapshot_date",
    "closed_date", "disputed", "contract_id", "amount",
]


def latest_events(typed: DataFrame) -> DataFrame:
    """Latest state per event_id: greatest snapshot_date, then file_name, then line_no."""
    latest = latest_by(
        typed.select(*LATEST_COLUMNS, "file_name", "line_no"),
        key=["event_id"], order=["snapshot_date", "file_name", "line_no"],
    )
    return latest.select(*LATEST_COLUMNS)


def latest_event_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest known state of every credit event across all snapshot files."""
    return latest_events(typed_records(_lines(spark, tables_dir)))


def event_status_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot date, event code and status: loaded record count and total amount."""
    typed = typed_records(_lines(spark, tables_dir))
    return typed.groupBy("snapshot_date", "event_code", "event_status").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
    )


def dispute_amount_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bank: events in their latest state, how many are disputed and the disputed amount."""
    latest = latest_event_snapshot(spark, tables_dir)
    return latest.groupBy("bank_code").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("disputed"), F.lit(1))).alias("n_disputed"),
        F.coalesce(F.sum(F.when(F.col("disputed"), F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
        .alias("disputed_amount"),
    )


def event_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event code: closed events in their latest state, average and longest days open."""
    latest = latest_event_snapshot(spark, tables_dir).where(F.col("closed_date").isNotNull())
    days = F.datediff("closed_date", "opened_date")
    return latest.groupBy("event_code").agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.avg(days).alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once: (file_name, group_first, n_files).

    Files are first grouped by a content fingerprint (line count, total length and two independent
    64-bit hashes of every (line_no, line), combined with XOR, so order within the file matters).
    Each candidate is then compared line by line with its group's first file, so the result is exact;
    only files whose lines all equal the first file's stay in the group.
    """
    h1 = F.xxhash64("line_no", "line")
    h2 = F.xxhash64(F.lit("fingerprint"), "line", "line_no")
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("line").cast("long")).alias("n_chars"),
        F.bit_xor(h1).alias("h1"),
        F.bit_xor(h2).alias("h2"),
    )
    groups = prints.groupBy("n_lines", "n_chars", "h1", "h2").agg(
        F.min("file_name").alias("group_first"), F.count(F.lit(1)).alias("n_candidates")
    ).where(F.col("n_candidates") > 1)
    members = prints.join(groups, ["n_lines", "n_chars", "h1", "h2"]).select("file_name", "group_first", "n_lines")

    member_lines = lines.join(members.select("file_name", "group_first"), "file_name")
    firsts = groups.select(F.col("group_first").alias("file_name"))
    first_lines = lines.join(firsts, "file_name", "left_semi").select(
        F.col("file_name").alias("group_first"), "line_no", F.col("line").alias("first_line")
    )
    compared = member_lines.join(first_lines, ["group_first", "line_no"], "left")
    equal = compared.groupBy("file_name", "group_first").agg(
        F.count(F.when(F.col("line") == F.col("first_line"), F.lit(1))).alias("n_equal")
    )
    verified = members.join(equal, ["file_name", "group_first"]).where(F.col("n_equal") == F.col("n_lines"))
    sizes = verified.groupBy("group_first").agg(F.count(F.lit(1)).alias("n_files"))
    return verified.join(sizes, "group_first").where(F.col("n_files") > 1).select(
        "file_name", "group_first", "n_files"
    )


def duplicate_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event files identical to at least one other file, with their group's first name and size."""
    return duplicate_files(_lines(spark, tables_dir))


def resolve_parties(typed: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Distinct (bank_code, local_party_id) pairs of the feed with their master counterparty id.

    The master key is the counterparty's trimmed bank code and local party id; the smallest id wins
    when several match; null when none does.  ``n_records`` counts the pair's records.
    """
    pairs = typed.groupBy("bank_code", "local_party_id").agg(F.count(F.lit(1)).alias("n_records"))
    master = counterparties.select(
        F.trim("bank_code").alias("__bank"), F.trim("local_party_id").alias("__party"), "counterparty_id"
    ).groupBy("__bank", "__party").agg(F.min("counterparty_id").alias("counterparty_id"))
    j = pairs.join(
        master, (pairs["bank_code"] == master["__bank"]) & (pairs["local_party_id"] == master["__party"]), "left"
    )
    return j.select("bank_code", "local_party_id", "counterparty_id", "n_records")


def feed_party_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed parties resolved to master counterparty ids; unresolved ones have a null id."""
    return resolve_parties(typed_records(_lines(spark, tables_dir)), read_table(spark, tables_dir, "src_counterparty"))


def approx_distinct_parties_by_bank(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per bank: estimated number of distinct local parties (HyperLogLog++, merged map-side)."""
    typed = typed_records(_lines(spark, tables_dir))
    return typed.groupBy("bank_code").agg(
        F.approx_count_distinct("local_party_id", rsd).alias("n_parties")
    )


def party_key(bank: str = "bank_code", party: str = "local_party_id"):
    return F.concat(F.col(bank), F.lit("|"), F.col(party))


def contract_groups(typed: DataFrame) -> DataFrame:
    """Parties linked, directly or through others, by sharing contracts: group id and size per party."""
    links = typed.where(F.col("contract_id").isNotNull()).select(
        "bank_code", "local_party_id", party_key().alias("party"), "contract_id"
    )
    parties = links.select("bank_code", "local_party_id", "party").distinct()
    comp = bipartite_components(
        links.where(F.col("party").isNotNull()).select("party", "contract_id"), "party", "contract_id"
    )
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    # Both sides grow with the parties, so they are shuffled and never broadcast through the driver.
    labelled = parties.join(comp.hint("merge"), "party", "left").join(sized.hint("merge"), "component", "left")
    return labelled.select(
        "bank_code", "local_party_id",
        F.coalesce(F.col("component"), F.col("party")).alias("group_id"),
        F.coalesce(F.col("group_size"), F.lit(1)).cast("long").alias("group_size"),
    )


def party_contract_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of local parties connected through shared contracts in the event feed."""
    return contract_groups(typed_records(_lines(spark, tables_dir)))


# --------------------------------------------------------------------------------------------------
# DuckDB statements stating each job's result over the line table.
# --------------------------------------------------------------------------------------------------

def _cut_sql(src: str) -> str:
    return ", ".join(f"substring({src}, {s}, {e - s + 1}) AS {n}" for n, s, e in EVENT_RECORD_LAYOUT)


_CLEAN = "regexp_replace(line, '\\r$', '')"

FEED_SCAN_SQL = f"""
SELECT file_name, line_no, {_cut_sql(_CLEAN)} FROM feed_lines
"""

_BOUNDS_CTE = """
b AS (SELECT file_name, min(line_no) AS f, max(line_no) AS l FROM feed_lines GROUP BY file_name),
j AS (SELECT x.file_name, x.line_no, x.line, b.f, b.l FROM feed_lines x JOIN b USING (file_name))
"""

FEED_TRIM_SQL = f"""
WITH {_BOUNDS_CTE}
SELECT file_name, line_no, line FROM j WHERE line_no > f AND line_no < l
"""

FEED_LOAD_AUDIT_SQL = f"""
WITH {_BOUNDS_CTE},
a AS (
  SELECT file_name,
         regexp_replace(max(CASE WHEN line_no = f THEN line END), '\\r$', '') AS header,
         regexp_replace(max(CASE WHEN line_no = l THEN line END), '\\r$', '') AS tr,
         count(*) FILTER (WHERE line_no > f AND line_no < l) AS record_count,
         arg_min(line, line_no) FILTER (WHERE line_no > f AND line_no < l) AS first_record
  FROM j GROUP BY file_name),
c AS (SELECT *, CASE WHEN regexp_full_match(tr, 'TRL[0-9]{{9}}') THEN CAST(substring(tr, 4, 9) AS BIGINT) END AS tc
      FROM a)
SELECT file_name, header, record_count,
       substring(regexp_replace(first_record, '\\r$', ''), 319, 8) AS first_partition,
       tc AS trailer_count, coalesce(tc = record_count, false) AS trailer_ok
FROM c
"""

_WAREHOUSE_CUT = ", ".join(
    f"substring(rec, {s}, {e - s + 1}) AS {n}"
    for n, s, e in sorted(EVENT_RECORD_LAYOUT, key=lambda x: WAREHOUSE_FIELDS.index(x[0]))
)

FIXED_WIDTH_INGEST_SQL = f"""
WITH {_BOUNDS_CTE},
r AS (SELECT regexp_replace(line, '\\r$', '') AS rec FROM j WHERE line_no > f AND line_no < l)
SELECT {_WAREHOUSE_CUT} FROM r
"""

_DATE_OK = "(regexp_full_match({0}, '[0-9]{{8}}') AND try_strptime({0}, '%Y%m%d') IS NOT NULL)"

_CHECKED_CTE = f"""
{_BOUNDS_CTE},
r AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS rec FROM j WHERE line_no > f AND line_no < l),
cut AS (SELECT file_name, line_no, rec, {_cut_sql('rec')} FROM r),
chk AS (
  SELECT *, CASE
    WHEN length(rec) <> {EVENT_RECORD_LENGTH} THEN 'bad_length'
    WHEN NOT {_DATE_OK.format('opened_date')} OR NOT {_DATE_OK.format('snapshot_date')}
         OR NOT (closed_date = '        ' OR {_DATE_OK.format('closed_date')}) THEN 'bad_date'
    WHEN NOT regexp_full_match(trim(amount, ' '), '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN 'bad_amount'
    WHEN technical_flag NOT IN ('0', '1') OR dispute_flag NOT IN ('O', 'N') THEN 'bad_flag'
    ELSE 'ok' END AS reason
  FROM cut)
"""

FIXED_WIDTH_QUARANTINE_SQL = f"""
WITH {_CHECKED_CTE}
SELECT file_name, line_no, reason FROM chk
"""

_NULLIF = "nullif(trim({0}, ' '), '') AS {0}"

TYPED_CTE = f"""
{_CHECKED_CTE},
typed AS (
  SELECT file_name, line_no, {", ".join(_NULLIF.format(c) for c in TEXT_FIELDS)},
         CAST(strptime(opened_date, '%Y%m%d') AS DATE) AS opened_date,
         CAST(strptime(snapshot_date, '%Y%m%d') AS DATE) AS snapshot_date,
         CASE WHEN closed_date <> '        ' THEN CAST(strptime(closed_date, '%Y%m%d') AS DATE) END AS closed_date,
         technical_flag = '1' AS technical, dispute_flag = 'O' AS disputed,
         {_NULLIF.format('contract_id')},
         TRY_CAST(trim(amount, ' ') AS DECIMAL(19, 2)) AS amount
  FROM chk WHERE reason = 'ok')
"""

FIXED_WIDTH_TYPED_LOAD_SQL = f"""
WITH {TYPED_CTE}
SELECT * FROM typed
"""

_LATEST_CTE = f"""
{TYPED_CTE},
latest AS (
  SELECT {", ".join(LATEST_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY snapshot_date DESC, file_name DESC, line_no DESC) AS rn
    FROM typed) WHERE rn = 1)
"""

LATEST_EVENT_SNAPSHOT_SQL = f"""
WITH {_LATEST_CTE}
SELECT * FROM latest
"""

EVENT_STATUS_DAILY_COUNTS_SQL = f"""
WITH {TYPED_CTE}
SELECT snapshot_date, event_code, event_status, count(*) AS n_records,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS total_amount
FROM typed GROUP BY ALL
"""

DISPUTE_AMOUNT_BY_BANK_SQL = f"""
WITH {_LATEST_CTE}
SELECT bank_code, count(*) AS n_events, count(*) FILTER (WHERE disputed) AS n_disputed,
       CAST(coalesce(sum(amount) FILTER (WHERE disputed), 0) AS DECIMAL(38, 2)) AS disputed_amount
FROM latest GROUP BY bank_code
"""

EVENT_DURATION_STATS_SQL = f"""
WITH {_LATEST_CTE}
SELECT event_code, count(*) AS n_closed, avg(closed_date - opened_date) AS avg_days,
       CAST(max(closed_date - opened_date) AS INTEGER) AS max_days
FROM latest WHERE closed_date IS NOT NULL GROUP BY event_code
"""

DUPLICATE_FILE_DETECTION_SQL = """
WITH f AS (SELECT file_name, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS body,
                  count(*) AS n FROM feed_lines GROUP BY file_name),
g AS (SELECT body, n, min(file_name) AS group_first, count(*) AS n_files FROM f GROUP BY body, n HAVING count(*) > 1)
SELECT f.file_name, g.group_first, g.n_files FROM f JOIN g USING (body, n)
"""

FEED_PARTY_RESOLUTION_SQL = f"""
WITH {TYPED_CTE},
pairs AS (SELECT bank_code, local_party_id, count(*) AS n_records FROM typed GROUP BY ALL),
m AS (SELECT trim(bank_code, ' ') AS b, trim(local_party_id, ' ') AS p, min(counterparty_id) AS counterparty_id
      FROM src_counterparty GROUP BY ALL)
SELECT pairs.bank_code, pairs.local_party_id, m.counterparty_id, pairs.n_records
FROM pairs LEFT JOIN m ON pairs.bank_code = m.b AND pairs.local_party_id = m.p
"""

EXACT_DISTINCT_PARTIES_BY_BANK_SQL = f"""
WITH {TYPED_CTE}
SELECT bank_code, count(DISTINCT local_party_id) AS n_parties FROM typed GROUP BY bank_code
"""


FEED_SNAPSHOT_GAPS_SQL = f"""
WITH {_BOUNDS_CTE},
h AS (SELECT DISTINCT substring(hdr, 4, 5) AS bank_code, CAST(try_strptime(substring(hdr, 9, 8), '%Y%m%d') AS DATE) AS d
      FROM (SELECT regexp_replace(line, '\\r$', '') AS hdr FROM j WHERE line_no = f)
      WHERE starts_with(hdr, 'HDR')),
k AS (SELECT bank_code, min(d) AS lo, max(d) AS hi FROM h WHERE d IS NOT NULL GROUP BY bank_code),
days AS (SELECT bank_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM k)
SELECT bank_code, missing_date FROM days
WHERE isodow(missing_date) < 6 AND (bank_code, missing_date) NOT IN (SELECT bank_code, d FROM h WHERE d IS NOT NULL)
"""


def snapshot_gaps(lines: DataFrame) -> DataFrame:
    """Weekdays between each bank's first and last snapshot on which no file of that bank arrived.

    A file's bank and snapshot date come from its header line (``HDR``, 5-character bank code,
    yyyyMMdd date).  Each bank's calendar is generated with ``sequence`` over its own date range, so
    the work is bounded by banks times days.
    """
    b = lines.groupBy("file_name").agg(F.min("line_no").alias("__first"))
    headers = lines.join(b, "file_name").where(F.col("line_no") == F.col("__first")).select(
        strip_cr("line").alias("hdr")
    ).where(F.col("hdr").startswith("HDR"))
    arrived = headers.select(
        F.substring("hdr", 4, 5).alias("bank_code"),
        F.try_to_date(F.substring("hdr", 9, 8), "yyyyMMdd").alias("day"),
    ).where(F.col("day").isNotNull()).distinct()
    spans = arrived.groupBy("bank_code").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = spans.select("bank_code", F.explode(F.sequence("lo", "hi")).alias("day")).where(
        F.dayofweek("day").between(2, 6)
    )
    missing = calendar.join(arrived, ["bank_code", "day"], "left_anti")
    return missing.select("bank_code", F.col("day").alias("missing_date"))


def feed_snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bank, the weekdays inside its snapshot range for which no event file arrived."""
    return snapshot_gaps(_lines(spark, tables_dir))


EVENT_STATUS_TRANSITIONS_SQL = f"""
WITH {TYPED_CTE},
snap AS (
  SELECT event_id, snapshot_date, event_code, event_status FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, snapshot_date
                                 ORDER BY file_name DESC, line_no DESC) AS rn
    FROM typed WHERE event_id IS NOT NULL) WHERE rn = 1),
t AS (SELECT event_code, lag(event_status) OVER (PARTITION BY event_id ORDER BY snapshot_date) AS from_status,
             event_status AS to_status,
             lag(snapshot_date) OVER (PARTITION BY event_id ORDER BY snapshot_date) AS prev_date
      FROM snap)
SELECT event_code, from_status, to_status, count(*) AS n_transitions
FROM t WHERE prev_date IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY ALL
"""


def status_transitions(typed: DataFrame) -> DataFrame:
    """Per event code: how often an event's status changed between consecutive snapshots of it.

    Each event's state per snapshot date is its last record of that date (greatest file_name, then
    line_no); the code is the later snapshot's.  The window runs per event, whose rows are bounded by
    its number of snapshots.
    """
    per_snapshot = latest_by(
        typed.where(F.col("event_id").isNotNull()).select(
            "event_id", "snapshot_date", "event_code", "event_status", "file_name", "line_no"
        ),
        key=["event_id", "snapshot_date"], order=["file_name", "line_no"],
    )
    w = Window.partitionBy("event_id").orderBy("snapshot_date")
    steps = per_snapshot.select(
        "event_code",
        F.lag("event_status").over(w).alias("from_status"),
        F.col("event_status").alias("to_status"),
        F.lag("snapshot_date").over(w).alias("__prev"),
    )
    changed = steps.where(F.col("__prev").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("event_code", "from_status", "to_status").agg(F.count(F.lit(1)).alias("n_transitions"))


def event_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes of credit events between consecutive snapshots, counted per event code."""
    return status_transitions(typed_records(_lines(spark, tables_dir)))


PARTY_DISPUTE_RATE_SQL = f"""
WITH {_LATEST_CTE}
SELECT bank_code, local_party_id, count(*) AS n_events, count(*) FILTER (WHERE disputed) AS n_disputed,
       count(*) FILTER (WHERE disputed) / count(*) AS dispute_share
FROM latest GROUP BY bank_code, local_party_id
"""


def party_dispute_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bank and local party: events in their latest state, how many are disputed, and the share."""
    latest = latest_event_snapshot(spark, tables_dir)
    agg = latest.groupBy("bank_code", "local_party_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("disputed"), F.lit(1))).alias("n_disputed"),
    )
    return agg.withColumn("dispute_share", F.col("n_disputed") / F.col("n_events"))
