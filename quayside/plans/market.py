"""Market-data jobs over the trade and quote feeds.

Both feeds repeat replayed messages (same ``seq``), deliver about 1% of rows late (file order is
arrival order) and carry a hot instrument with a tenth of all rows.  The jobs therefore:

* deduplicate by ``seq`` only where the result is defined on distinct messages;
* aggregate with map-side combinable functions (``min_by``/``max_by``/``sum``), never collecting a
  group;
* run ordered windows over (instrument, time slice) rather than over a whole instrument.

Each ``*_SQL`` constant is a DuckDB statement over the same tables that states the job's result; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.timecols import MS_PER_MINUTE, epoch_millis, floor_to, slice_index, utc_day
from quayside.operators.asof import asof_join
from quayside.operators.dedup import drop_replays
from quayside.operators.fill import forward_fill as fill_series
from quayside.operators.fill import pivot_fill
from quayside.session import read_table, scratch_dir
from quayside.sinks.files import write_by_outcome
from quayside.sources.events import QUOTE_SCHEMA, TRADE_SCHEMA, labelled_events, typed_event_scan

# Width of the time slices that split one instrument's timeline across tasks.  A minute keeps a slice of
# the hot instrument (a tenth of all messages) to a few million rows even on a full-size feed, while the
# per-slice summary stays small (instruments x trading minutes).
FILL_SLICE_MS = MS_PER_MINUTE
# The global (all-instrument) order of the wide view is cut into minute slices.
PIVOT_SLICE_MS = MS_PER_MINUTE
STALE_GAP_MS = 300_000
LATE_ARRIVAL_MS = 300_000

EVENT_ORDER = ["timestamp", "kind", "seq"]
FILL_COLUMNS = ["id", "timestamp", "seq", "kind", "bid", "ask", "price", "quantity"]


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = typed_event_scan(read_table(spark, tables_dir, "trades"), TRADE_SCHEMA, keep=("seq",))
    quotes = typed_event_scan(read_table(spark, tables_dir, "quotes"), QUOTE_SCHEMA, keep=("seq",))
    t = trades.select(
        "id", "timestamp", "seq", F.lit("trade").alias("kind"),
        F.lit(None).cast("double").alias("bid"), F.lit(None).cast("double").alias("ask"), "price", "quantity",
    )
    q = quotes.select(
        "id", "timestamp", "seq", F.lit("quote").alias("kind"), "bid", "ask",
        F.lit(None).cast("double").alias("price"), F.lit(None).cast("double").alias("quantity"),
    )
    return t.unionByName(q)


def _sorted(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


# --------------------------------------------------------------------------------------------------
# Fill, pivot, as-of
# --------------------------------------------------------------------------------------------------

TRADE_QUOTE_FILL_SQL = """
WITH ev AS (
  SELECT id, "timestamp", seq, 'trade' AS kind, CAST(NULL AS DOUBLE) AS bid, CAST(NULL AS DOUBLE) AS ask,
         price, quantity FROM trades
  UNION ALL
  SELECT id, "timestamp", seq, 'quote' AS kind, bid, ask, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM quotes)
SELECT id, "timestamp", seq, kind,
       last_value(bid IGNORE NULLS) OVER w AS bid,
       last_value(ask IGNORE NULLS) OVER w AS ask,
       last_value(price IGNORE NULLS) OVER w AS price,
       last_value(quantity IGNORE NULLS) OVER w AS quantity
FROM ev
WINDOW w AS (PARTITION BY id ORDER BY "timestamp" ASC NULLS FIRST, kind, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY "timestamp" ASC NULLS FIRST, kind, seq
"""


def trade_quote_fill(spark: SparkSession, tables_dir: str, slice_ms: int = FILL_SLICE_MS) -> DataFrame:
    """One time-ordered history of trades and quotes; each value carries the instrument's latest value.

    Every input row (replays included) gives one output row.  Within an instrument, rows order by event
    time (nulls first), quotes before trades, then ``seq``; bid, ask, price and quantity each take the
    last non-null value at or before the row.  Rows come back in the global (time, kind, seq) order.
    """
    ev = _events(spark, tables_dir)
    filled = fill_series(
        ev, keys=["id"], order=EVENT_ORDER, values=["bid", "ask", "price", "quantity"],
        bucket=slice_index("timestamp", slice_ms),
    )
    return _sorted(filled.select(*FILL_COLUMNS), EVENT_ORDER)


def global_slices(slice_ms: int, rows_without_time: int = 100_000) -> Column:
    """Slices of the order (timestamp with nulls first, kind, seq) over all instruments, as ascending numbers.

    Rows without a time come before all others, in slices of their own by kind and message number.
    """
    first = F.lit(-(1 << 62)) + F.when(F.col("kind") == "quote", 0).otherwise(1 << 61) + F.floor(F.col("seq") / rows_without_time)
    return F.coalesce(slice_index("timestamp", slice_ms), first)


WIDE_MEASURES = ["bid", "ask", "price", "quantity"]


def watchlist_ids(instruments: DataFrame) -> list[int]:
    """Ids of the watchlist instruments, ascending.  They become columns, so the list is read by the driver."""
    rows = instruments.where(F.col("watchlist") & F.col("id").isNotNull()).select("id").distinct().orderBy("id").collect()
    return [r["id"] for r in rows]


def _wide_sql() -> str:
    cases = ",\n".join(
        f"    CASE WHEN id = (SELECT id FROM wl WHERE k = {k}) THEN {m} END AS w{k}_{m}"
        for k in range(1, 5) for m in WIDE_MEASURES
    )
    fills = ",\n".join(
        f"  last_value(w{k}_{m} IGNORE NULLS) OVER w AS w{k}_{m}" for k in range(1, 5) for m in WIDE_MEASURES
    )
    return f"""
WITH wl AS (SELECT id, row_number() OVER (ORDER BY id) AS k FROM instruments WHERE watchlist),
ev AS (
  SELECT id, "timestamp", seq, 'trade' AS kind, CAST(NULL AS DOUBLE) AS bid, CAST(NULL AS DOUBLE) AS ask,
         price, quantity FROM trades
  UNION ALL
  SELECT id, "timestamp", seq, 'quote' AS kind, bid, ask, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM quotes),
x AS (SELECT *,
{cases}
  FROM ev)
SELECT id, "timestamp", seq, kind, bid, ask, price, quantity,
{fills}
FROM x
WINDOW w AS (ORDER BY "timestamp" ASC NULLS FIRST, kind, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY "timestamp" ASC NULLS FIRST, kind, seq
"""


TRADE_QUOTE_PIVOT_SQL = _wide_sql()


def trade_quote_pivot(spark: SparkSession, tables_dir: str, slice_ms: int = PIVOT_SLICE_MS) -> DataFrame:
    """Every trade and quote row plus, per watchlist instrument, its latest bid/ask/price/quantity.

    Slot ``wK`` is the K-th smallest watchlist id.  The wide columns follow one global order across all
    instruments (time, quotes before trades, seq); the row's own columns stay unfilled.
    """
    ids = watchlist_ids(read_table(spark, tables_dir, "instruments"))
    ev = _events(spark, tables_dir)
    wide = pivot_fill(
        ev, key="id", order=EVENT_ORDER, values=WIDE_MEASURES, key_values=ids,
        names=[f"w{i}" for i in range(1, len(ids) + 1)], bucket=global_slices(slice_ms),
    )
    return _sorted(wide, EVENT_ORDER)


QUOTE_FORWARD_FILL_SQL = """
SELECT seq, id, "timestamp",
       last_value(bid IGNORE NULLS) OVER w AS bid,
       last_value(ask IGNORE NULLS) OVER w AS ask
FROM quotes
WINDOW w AS (PARTITION BY id ORDER BY "timestamp" ASC NULLS FIRST, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def quote_forward_fill(spark: SparkSession, tables_dir: str, slice_ms: int = FILL_SLICE_MS) -> DataFrame:
    """Fill each null bid or ask of a quote with the instrument's latest earlier non-null value."""
    q = typed_event_scan(read_table(spark, tables_dir, "quotes"), QUOTE_SCHEMA, keep=("seq",))
    return fill_series(
        q, keys=["id"], order=["timestamp", "seq"], values=["bid", "ask"],
        bucket=slice_index("timestamp", slice_ms),
    )


ASOF_TRADE_QUOTE_SQL = """
SELECT t.seq, t.id, t."timestamp", t.price, t.quantity,
       q.seq AS quote_seq, q."timestamp" AS quote_timestamp, q.bid, q.ask
FROM trades t
LEFT JOIN LATERAL (
  SELECT seq, "timestamp", bid, ask FROM quotes q
  WHERE q.id = t.id AND q."timestamp" IS NOT NULL AND q."timestamp" <= t."timestamp"
  ORDER BY q."timestamp" DESC, q.seq DESC LIMIT 1) q ON TRUE
"""


def asof_trade_quote_join(spark: SparkSession, tables_dir: str, slice_ms: int = FILL_SLICE_MS) -> DataFrame:
    """Each trade with its instrument's prevailing quote (latest at or before the trade time)."""
    trades = read_table(spark, tables_dir, "trades").select("seq", "id", "timestamp", "price", "quantity")
    quotes = read_table(spark, tables_dir, "quotes").select("seq", "id", "timestamp", "bid", "ask")
    return asof_join(
        trades, quotes, key="id", time="timestamp",
        right_cols=["seq", "timestamp", "bid", "ask"],
        right_names=["quote_seq", "quote_timestamp", "bid", "ask"],
        tie="seq", bucket_ms=slice_ms,
    )


# --------------------------------------------------------------------------------------------------
# Deduplication and validation
# --------------------------------------------------------------------------------------------------

QUOTE_DEDUP_SQL = "SELECT DISTINCT seq, id, \"timestamp\", bid, ask, received_at FROM quotes"
TRADE_DEDUP_SQL = "SELECT DISTINCT seq, id, \"timestamp\", price, quantity, received_at FROM trades"


def quote_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes with replayed messages removed: one row per ``seq``."""
    q = read_table(spark, tables_dir, "quotes").select("seq", "id", "timestamp", "bid", "ask", "received_at")
    return drop_replays(q)


def trade_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with replayed messages removed: one row per ``seq``."""
    t = read_table(spark, tables_dir, "trades").select(
        "seq", "id", "timestamp", "price", "quantity", "received_at"
    )
    return drop_replays(t)


QUOTE_VALIDATION_SQL = """
SELECT DISTINCT q.seq, q.id,
  CASE WHEN q.id IS NULL THEN 'null_id'
       WHEN q."timestamp" IS NULL THEN 'null_timestamp'
       WHEN q.id NOT IN (SELECT id FROM instruments) THEN 'unknown_instrument'
       WHEN q.bid IS NULL OR q.ask IS NULL THEN 'one_sided'
       WHEN q.bid > q.ask THEN 'crossed'
       ELSE 'ok' END AS reason
FROM quotes q
"""


def classify_quotes(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Distinct quote messages with a ``reason``: the first failed check, or 'ok'.

    Checks in order: null_id, null_timestamp, unknown_instrument, one_sided, crossed.  The instrument
    list is reference data joined by id; Spark broadcasts it when its measured size allows.
    """
    known = instruments.select(F.col("id").alias("__known_id")).distinct()
    q = drop_replays(quotes)
    joined = q.join(known, q["id"] == known["__known_id"], "left")
    reason = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col("__known_id").isNull(), "unknown_instrument")
        .when(F.col("bid").isNull() | F.col("ask").isNull(), "one_sided")
        .when(F.col("bid") > F.col("ask"), "crossed")
        .otherwise("ok")
    )
    return joined.select(*q.columns, reason.alias("reason"))


def quote_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every distinct quote, write accepted and quarantined quotes, return (seq, id, reason)."""
    spark_quotes = read_table(spark, tables_dir, "quotes")
    checked = classify_quotes(spark_quotes, read_table(spark, tables_dir, "instruments"))
    out = scratch_dir(spark, "quote_validation")
    write_by_outcome(checked, out)
    return spark.read.schema(checked.schema).parquet(out).select("seq", "id", "reason")


# --------------------------------------------------------------------------------------------------
# Aggregates
# --------------------------------------------------------------------------------------------------

_DAY_SQL = "DATE '1970-01-01' + CAST(floor(\"timestamp\" / 86400000) AS INTEGER)"

QUOTE_SPREAD_DAILY_SQL = f"""
WITH q AS (SELECT DISTINCT seq, id, "timestamp", bid, ask FROM quotes
           WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
             AND bid <= ask)
SELECT id, {_DAY_SQL} AS day, count(*) AS n_quotes, avg(ask - bid) AS avg_spread,
       min(ask - bid) AS min_spread, max(ask - bid) AS max_spread, avg((bid + ask) / 2) AS avg_mid
FROM q GROUP BY 1, 2
"""


def _valid_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "quotes").select("seq", "id", "timestamp", "bid", "ask")
    q = q.where(
        F.col("id").isNotNull() & F.col("timestamp").isNotNull() & F.col("bid").isNotNull()
        & F.col("ask").isNotNull() & (F.col("bid") <= F.col("ask"))
    )
    return drop_replays(q)


def quote_spread_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and UTC day: valid quote count, spread average/min/max and average mid."""
    q = _valid_quotes(spark, tables_dir)
    spread = F.col("ask") - F.col("bid")
    return q.groupBy("id", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.avg(spread).alias("avg_spread"),
        F.min(spread).alias("min_spread"),
        F.max(spread).alias("max_spread"),
        F.avg((F.col("bid") + F.col("ask")) / 2).alias("avg_mid"),
    )


def _priced_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_table(spark, tables_dir, "trades").select("seq", "id", "timestamp", "price", "quantity")
    t = t.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull() & F.col("price").isNotNull())
    return drop_replays(t)


TRADE_MINUTE_BARS_SQL = """
WITH t AS (SELECT DISTINCT seq, id, "timestamp", price, quantity FROM trades
           WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL)
SELECT id, CAST(floor("timestamp" / 60000) * 60000 AS BIGINT) AS minute_start,
       arg_min(price, ("timestamp", seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, ("timestamp", seq)) AS close, coalesce(sum(quantity), 0) AS volume,
       count(*) AS n_trades
FROM t GROUP BY 1, 2
"""


def minute_bars(trades: DataFrame) -> DataFrame:
    """OHLC bars per instrument and minute from distinct, priced trades.

    open/close are the prices of the first/last trade by (timestamp, seq); volume sums non-null
    quantities (0 when none).  All aggregates combine map-side.
    """
    order = F.struct("timestamp", "seq")
    return trades.groupBy("id", floor_to("timestamp", MS_PER_MINUTE).alias("minute_start")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    )


def trade_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and minute: open, high, low, close, volume and trade count."""
    return minute_bars(_priced_trades(spark, tables_dir))


TRADE_VWAP_DAILY_SQL = f"""
WITH t AS (SELECT DISTINCT seq, id, "timestamp", price, quantity FROM trades
           WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL AND quantity > 0)
SELECT id, {_DAY_SQL} AS day, sum(quantity) AS quantity, sum(price * quantity) AS notional,
       sum(price * quantity) / sum(quantity) AS vwap, count(*) AS n_trades
FROM t GROUP BY 1, 2
"""


def trade_vwap_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and UTC day: traded quantity, notional, VWAP and trade count (quantity > 0)."""
    t = _priced_trades(spark, tables_dir).where(F.col("quantity") > 0)
    agg = t.groupBy("id", utc_day("timestamp").alias("day")).agg(
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("price") * F.col("quantity")).alias("notional"),
        F.count(F.lit(1)).alias("n_trades"),
    )
    return agg.select("id", "day", "quantity", "notional",
                      (F.col("notional") / F.col("quantity")).alias("vwap"), "n_trades")


QUOTE_GAP_REPORT_SQL = f"""
WITH q AS (SELECT DISTINCT seq, id, "timestamp" FROM quotes WHERE id IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT id, "timestamp",
             lag("timestamp") OVER (PARTITION BY id, {_DAY_SQL} ORDER BY "timestamp", seq) AS prev
      FROM q)
SELECT id, prev AS gap_start, "timestamp" AS gap_end, "timestamp" - prev AS gap_ms
FROM p WHERE "timestamp" - prev > {STALE_GAP_MS}
"""


def quote_gap_report(spark: SparkSession, tables_dir: str, slice_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Stale periods: consecutive quotes of one instrument and UTC day more than five minutes apart.

    Consecutive pairs inside a slice (a minute by default) come from a ``lag`` window over
    (instrument, slice); pairs that straddle slices come from the first and last quote of each slice, so
    no task ever holds a whole instrument-day.  ``slice_ms`` must divide a day.
    """
    q = drop_replays(
        read_table(spark, tables_dir, "quotes").select("seq", "id", "timestamp")
        .where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    ).withColumn("__slice", slice_index("timestamp", slice_ms)).withColumn("__day", utc_day("timestamp"))

    w = Window.partitionBy("id", "__slice").orderBy("timestamp", "seq")
    inner = q.select("id", "timestamp", F.lag("timestamp").over(w).alias("prev"))

    edges = q.groupBy("id", "__day", "__slice").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    w_edges = Window.partitionBy("id", "__day").orderBy("__slice")
    across = edges.select(
        "id", F.col("first_ts").alias("timestamp"), F.lag("last_ts").over(w_edges).alias("prev")
    )
    pairs = inner.unionByName(across).where(F.col("timestamp") - F.col("prev") > STALE_GAP_MS)
    return pairs.select(
        "id", F.col("prev").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        (F.col("timestamp") - F.col("prev")).alias("gap_ms"),
    )


TOP_INSTRUMENTS_BY_NOTIONAL_SQL = """
WITH t AS (SELECT DISTINCT seq, id, price, quantity FROM trades
           WHERE id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL),
n AS (SELECT id, sum(price * quantity) AS notional FROM t GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY notional DESC, id) AS INTEGER) AS rank, id, notional
FROM n ORDER BY notional DESC, id LIMIT 10
"""


def top_instruments_by_notional(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` instruments with the largest traded notional, ranked 1..k (ties to the smaller id)."""
    t = drop_replays(
        read_table(spark, tables_dir, "trades").select("seq", "id", "price", "quantity")
        .where(F.col("id").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull())
    )
    per_id = t.groupBy("id").agg(F.sum(F.col("price") * F.col("quantity")).alias("notional"))
    top = per_id.orderBy(F.col("notional").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("notional").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "notional")


TRADE_PRICE_OUTLIERS_SQL = f"""
WITH t AS (SELECT DISTINCT seq, id, "timestamp", price FROM trades
           WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL),
d AS (SELECT *, {_DAY_SQL} AS day FROM t),
s AS (SELECT id, day, avg(price) AS mean_price, stddev_samp(price) AS sd FROM d GROUP BY id, day)
SELECT d.seq, d.id, d.day, d.price, s.mean_price, (d.price - s.mean_price) / s.sd AS z
FROM d JOIN s USING (id, day)
WHERE s.sd > 0 AND abs(d.price - s.mean_price) / s.sd > 4
"""


def trade_price_outliers(spark: SparkSession, tables_dir: str, threshold: float = 4.0) -> DataFrame:
    """Trades priced more than ``threshold`` sample standard deviations from their instrument-day mean."""
    t = _priced_trades(spark, tables_dir).select("seq", "id", "price", utc_day("timestamp").alias("day"))
    stats = t.groupBy("id", "day").agg(
        F.avg("price").alias("mean_price"), F.stddev_samp("price").alias("sd")
    )
    j = t.join(stats, ["id", "day"])
    z = (F.col("price") - F.col("mean_price")) / F.col("sd")
    return j.where((F.col("sd") > 0) & (F.abs(z) > threshold)).select(
        "seq", "id", "day", "price", "mean_price", z.alias("z")
    )


INSTRUMENT_ENRICHED_TRADES_SQL = """
WITH t AS (SELECT DISTINCT seq, id, "timestamp", price, quantity FROM trades)
SELECT t.seq, t.id, t."timestamp", t.price, t.quantity, upper(trim(i.symbol)) AS symbol, i.currency,
       i.asset_class, t.price * t.quantity AS notional
FROM t LEFT JOIN instruments i ON t.id = i.id
"""


def instrument_enriched_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct trade with its instrument's symbol, currency and asset class, and its notional.

    Trades of unknown or null instruments are kept with null reference data.
    """
    t = drop_replays(
        read_table(spark, tables_dir, "trades").select("seq", "id", "timestamp", "price", "quantity")
    )
    ref = read_table(spark, tables_dir, "instruments").select(
        F.col("id").alias("__ref_id"), F.upper(F.trim(F.col("symbol"))).alias("symbol"), "currency", "asset_class"
    )
    j = t.join(ref, t["id"] == ref["__ref_id"], "left")
    return j.select(
        "seq", "id", "timestamp", "price", "quantity", "symbol", "currency", "asset_class",
        (F.col("price") * F.col("quantity")).alias("notional"),
    )


LATE_ROW_REPORT_SQL = f"""
WITH e AS (
  SELECT DISTINCT 'quote' AS kind, seq, id, "timestamp", received_at FROM quotes
  UNION ALL
  SELECT DISTINCT 'trade' AS kind, seq, id, "timestamp", received_at FROM trades)
SELECT kind, seq, id, "timestamp", received_at,
       CAST(epoch_us(received_at) // 1000 AS BIGINT) - "timestamp" AS delay_ms
FROM e
WHERE "timestamp" IS NOT NULL AND CAST(epoch_us(received_at) // 1000 AS BIGINT) - "timestamp" > {LATE_ARRIVAL_MS}
"""


def late_row_report(spark: SparkSession, tables_dir: str, limit_ms: int = LATE_ARRIVAL_MS) -> DataFrame:
    """Distinct quote and trade messages that arrived more than ``limit_ms`` after their event time."""
    def late(name: str, kind: str) -> DataFrame:
        df = read_table(spark, tables_dir, name).select("seq", "id", "timestamp", "received_at")
        df = df.where(F.col("timestamp").isNotNull())
        delay = epoch_millis("received_at") - F.col("timestamp")
        df = df.select(F.lit(kind).alias("kind"), "seq", "id", "timestamp", "received_at", delay.alias("delay_ms"))
        return drop_replays(df.where(F.col("delay_ms") > limit_ms))

    return late("quotes", "quote").unionByName(late("trades", "trade"))


DISTINCT_KEYS_SQL = "SELECT id FROM trades UNION SELECT id FROM quotes"


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct instrument ids found in trades or quotes (a null id gives one null row)."""
    t = read_table(spark, tables_dir, "trades").select("id")
    q = read_table(spark, tables_dir, "quotes").select("id")
    return t.unionByName(q).distinct()


TIME_SORT_SQL = """
SELECT seq, id, "timestamp", bid, ask, received_at FROM quotes
ORDER BY "timestamp" ASC NULLS FIRST, seq, received_at
"""


def time_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All quote rows (replays included) in ascending event time, nulls first, then seq, arrival."""
    q = read_table(spark, tables_dir, "quotes").select("seq", "id", "timestamp", "bid", "ask", "received_at")
    return _sorted(q, ["timestamp", "seq", "received_at"])


EVENT_UNION_SQL = """
SELECT 'trade' AS kind, seq, id, "timestamp", CAST(NULL AS DOUBLE) AS bid, CAST(NULL AS DOUBLE) AS ask,
       price, quantity, received_at FROM trades
UNION ALL
SELECT 'quote', seq, id, "timestamp", bid, ask, NULL, NULL, received_at FROM quotes
"""


def event_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and quotes as one event table with the union of their columns, duplicates kept."""
    return labelled_events(read_table(spark, tables_dir, "trades"), read_table(spark, tables_dir, "quotes"))


TYPED_QUOTE_SCAN_SQL = "SELECT seq, id, \"timestamp\", bid, ask FROM quotes"


def typed_quote_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes under the declared quote schema (id, timestamp, bid, ask), with seq for identification."""
    return typed_event_scan(read_table(spark, tables_dir, "quotes"), QUOTE_SCHEMA, keep=("seq",))


TYPED_TRADE_SCAN_SQL = "SELECT seq, id, \"timestamp\", price, quantity FROM trades"


def typed_trade_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades under the declared trade schema (id, timestamp, price, quantity), with seq."""
    return typed_event_scan(read_table(spark, tables_dir, "trades"), TRADE_SCHEMA, keep=("seq",))


# --------------------------------------------------------------------------------------------------
# Approximate aggregates
# --------------------------------------------------------------------------------------------------

def approx_trade_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per instrument: trade count and approximate 5th, 50th and 95th percentile price.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about n / accuracy) and merges
    sketches map-side, so a hot instrument never gathers its prices in one place.
    """
    t = drop_replays(
        read_table(spark, tables_dir, "trades").select("seq", "id", "price")
        .where(F.col("id").isNotNull() & F.col("price").isNotNull())
    )
    agg = t.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy).alias("__q"),
    )
    return agg.select("id", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


def approx_heavy_instruments(
    spark: SparkSession, tables_dir: str, share: float = 0.045, rsd: float = 0.02, final_log_k: int = 16
) -> DataFrame:
    """Instruments carrying about ``share`` or more of all distinct quote messages.

    Distinct messages per instrument are estimated with HyperLogLog++ sketches over ``seq``, merged
    map-side: no shuffle of the messages themselves and no global deduplication.  The total is the
    sum of the per-instrument estimates (each message belongs to one instrument).  The default cut of
    4.5% sits between the must-report (5%) and must-not-report (4%) shares; a relative error of 2% on
    an instrument's count is at most 0.1 point of share for the instruments near that cut.  The few
    instruments above it are then estimated with a finer sketch (0.4%), as 2% of the largest one may be much.
    """
    q = read_table(spark, tables_dir, "quotes").select("seq", "id").where(F.col("id").isNotNull())
    per_id = q.groupBy("id").agg(F.approx_count_distinct("seq", rsd).alias("n"))
    heavy = per_id.withColumn("total", F.sum("n").over(Window.partitionBy())).where(F.col("n") >= share * F.col("total"))
    # At most 1 / share instruments can be heavy, so they are broadcast.
    counted = q.join(F.broadcast(heavy.select("id", "total")), "id").groupBy("id", "total")
    counted = counted.agg(F.hll_sketch_estimate(F.hll_sketch_agg("seq", final_log_k)).alias("est_count"))
    return counted.select("id", "est_count", (F.col("est_count") / F.col("total")).alias("share"))


# --------------------------------------------------------------------------------------------------
# Execution quality
# --------------------------------------------------------------------------------------------------

TRADE_SLIPPAGE_DAILY_SQL = f"""
WITH t AS (SELECT DISTINCT seq, id, "timestamp", price FROM trades
           WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL),
m AS (
  SELECT t.*, q.bid, q.ask FROM t LEFT JOIN LATERAL (
    SELECT bid, ask FROM quotes q
    WHERE q.id = t.id AND q."timestamp" IS NOT NULL AND q."timestamp" <= t."timestamp"
    ORDER BY q."timestamp" DESC, q.seq DESC LIMIT 1) q ON TRUE),
s AS (SELECT id, {_DAY_SQL} AS day, (price - (bid + ask) / 2) / ((bid + ask) / 2) * 10000 AS bps
      FROM m WHERE bid IS NOT NULL AND ask IS NOT NULL AND bid <= ask AND bid + ask > 0)
SELECT id, day, count(*) AS n_trades, avg(bps) AS avg_slippage_bps, avg(abs(bps)) AS avg_abs_slippage_bps,
       max(abs(bps)) AS max_abs_slippage_bps
FROM s GROUP BY id, day
"""


def trade_slippage_daily(spark: SparkSession, tables_dir: str, slice_ms: int = FILL_SLICE_MS) -> DataFrame:
    """Per instrument and UTC day: how far trades printed from the prevailing quote mid, in basis points.

    Each distinct priced trade is matched to its instrument's latest quote at or before it (as-of
    join); trades whose prevailing quote is one-sided, crossed or non-positive are left out.
    """
    trades = drop_replays(
        read_table(spark, tables_dir, "trades").select("seq", "id", "timestamp", "price")
        .where(F.col("id").isNotNull() & F.col("timestamp").isNotNull() & F.col("price").isNotNull())
    )
    quotes = read_table(spark, tables_dir, "quotes").select("seq", "id", "timestamp", "bid", "ask")
    matched = asof_join(trades, quotes, key="id", time="timestamp", right_cols=["seq", "bid", "ask"],
                        right_names=["quote_seq", "bid", "ask"], tie="seq", bucket_ms=slice_ms)
    mid = (F.col("bid") + F.col("ask")) / 2
    valid = matched.where(
        F.col("bid").isNotNull() & F.col("ask").isNotNull() & (F.col("bid") <= F.col("ask")) & (mid > 0)
    )
    bps = (F.col("price") - mid) / mid * 10_000
    return valid.groupBy("id", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.avg(bps).alias("avg_slippage_bps"),
        F.avg(F.abs(bps)).alias("avg_abs_slippage_bps"),
        F.max(F.abs(bps)).alias("max_abs_slippage_bps"),
    )


QUOTE_TWAP_DAILY_SQL = f"""
WITH q AS (SELECT DISTINCT seq, id, "timestamp", bid, ask FROM quotes
           WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
             AND bid <= ask),
d AS (SELECT *, {_DAY_SQL} AS day, (bid + ask) / 2 AS mid FROM q),
n AS (SELECT *, lead("timestamp") OVER (PARTITION BY id, day ORDER BY "timestamp", seq) AS next_ts FROM d)
SELECT id, day, count(*) AS n_quotes,
       CASE WHEN sum(next_ts - "timestamp") > 0
            THEN sum(mid * (next_ts - "timestamp")) / sum(next_ts - "timestamp") END AS twap_mid,
       CAST(coalesce(sum(next_ts - "timestamp"), 0) AS BIGINT) AS covered_ms
FROM n GROUP BY id, day
"""


def quote_twap_daily(spark: SparkSession, tables_dir: str, slice_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Per instrument and UTC day: valid quotes, their time-weighted average mid and the time covered.

    Each mid stands until the instrument's next valid quote of the same day; the day's last quote
    carries no weight.  The successor of a quote comes from a ``lead`` window over (instrument, slice);
    only the last quote of each slice looks up the first quote of the next non-empty slice, through a
    per-slice summary, so no task holds a whole instrument-day.
    """
    q = _valid_quotes(spark, tables_dir).select(
        "seq", "id", "timestamp", ((F.col("bid") + F.col("ask")) / 2).alias("mid"),
        utc_day("timestamp").alias("day"), slice_index("timestamp", slice_ms).alias("__slice"),
    )
    w = Window.partitionBy("id", "__slice").orderBy("timestamp", "seq")
    inner = q.withColumn("next_ts", F.lead("timestamp").over(w))
    firsts = q.groupBy("id", "day", "__slice").agg(F.min("timestamp").alias("first_ts"))
    w_s = Window.partitionBy("id", "day").orderBy("__slice")
    following = firsts.select("id", "__slice", F.lead("first_ts").over(w_s).alias("__next_slice_ts"))
    slice_ends = inner.where(F.col("next_ts").isNull()).drop("next_ts").join(following, ["id", "__slice"], "left") \
        .withColumnRenamed("__next_slice_ts", "next_ts")
    rows = inner.where(F.col("next_ts").isNotNull()).unionByName(slice_ends)
    dur = F.col("next_ts") - F.col("timestamp")
    agg = rows.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.sum(F.col("mid") * dur).alias("__weighted"),
        F.sum(dur).alias("__covered"),
    )
    return agg.select(
        "id", "day", "n_quotes",
        F.when(F.col("__covered") > 0, F.col("__weighted") / F.col("__covered")).alias("twap_mid"),
        F.coalesce(F.col("__covered"), F.lit(0)).cast("long").alias("covered_ms"),
    )
