"""Streams of quote and trade messages landing as Parquet files.

A replay repeats a whole message, arrival time included.  Each stream keeps the messages it has accepted
in a log split by arrival day, and a message counts as a replay only if that log holds it.  No message is
dropped for landing late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.timecols import MS_PER_MINUTE, floor_to
from quayside.operators.asof import asof_join
from quayside.operators.fill import forward_fill
from quayside.operators.running import running_max_before

QUOTE_STREAM_SCHEMA = "seq long, id long, timestamp long, bid double, ask double, received_at timestamp"
TRADE_STREAM_SCHEMA = "seq long, id long, timestamp long, price double, quantity double, received_at timestamp"


def message_stream(spark: SparkSession, landing: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from Parquet files landing in ``landing``, as they are."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def message_log(spark: SparkSession, log: str, columns: DataFrame, up_to: int) -> DataFrame:
    """Messages accepted in batches up to ``up_to``, with their batch_id and arrival ``day``."""
    fields = ", ".join(f"{name} {kind}" for name, kind in columns.dtypes)
    return spark.read.schema(f"{fields}, batch_id long, day string").parquet(log).where(F.col("batch_id") <= up_to)


def first_deliveries(batch: DataFrame, log: str, batch_id: int, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """The messages of ``batch`` that no earlier batch held, each once; they are added to ``log``.

    Only the arrival days that occur in the batch are read from the log.  A batch that runs again
    rewrites its own part of the log.
    """
    spark, keys = batch.sparkSession, list(keys)
    day = F.coalesce(F.date_format("received_at", "yyyy-MM-dd"), F.lit("none"))
    rows = batch.withColumn("day", day).dropDuplicates(keys)
    if _exists(spark, log):
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        known = message_log(spark, log, batch, batch_id - 1).where(F.col("day").isin(days))
        rows = rows.join(known.select(*keys), keys, "left_anti")
    own = f"{log}/batch_id={batch_id}"
    rows.select(*batch.columns, "day").write.mode("overwrite").partitionBy("day").parquet(own)
    return spark.read.schema(batch.schema).parquet(own).select(*batch.columns)


# --------------------------------------------------------------------------------------------------
# Forward fill in arrival order, with per-instrument state
# --------------------------------------------------------------------------------------------------

FILLED_QUOTE_SCHEMA = "seq long, id long, timestamp long, received_at timestamp, bid double, ask double"
FILLED_QUOTE_COLUMNS = ["seq", "id", "timestamp", "received_at", "bid", "ask"]


def fill_quote_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Forward fill bid and ask per instrument in arrival order, as quotes stream in.

    Each micro-batch fills its new messages in (received_at, seq) order, starting from the last bid and
    ask of each instrument in ``<root>/last/v=<n>``.  The work is split by instrument and arrival
    minute.  Filled quotes go to ``<root>/filled/batch_id=<n>``; a batch that runs again rewrites its
    own folders.  A message that lands after later arrivals is filled from the state at that moment.
    """
    def fill(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        new = first_deliveries(batch, f"{root}/messages", batch_id).select(*FILLED_QUOTE_COLUMNS, F.lit(1).alias("fresh"))
        last = read_keyed_table(spark, f"{root}/last", before=batch_id)
        rows = new
        if last is not None:  # the state stands before all messages of the batch
            nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("seq", "long"), ("timestamp", "long"), ("received_at", "timestamp"))]
            rows = new.unionByName(last.select("id", "bid", "ask", *nothing, F.lit(0).alias("fresh")))
        minute = F.when(F.col("fresh") == 1, F.coalesce(F.floor(F.unix_micros("received_at") / F.lit(60_000_000)), F.lit(-1)))
        filled = forward_fill(rows, ["id"], ["fresh", "received_at", "seq"], ["bid", "ask"], bucket=minute)
        out = f"{root}/filled/batch_id={batch_id}"
        filled.where(F.col("fresh") == 1).select(*FILLED_QUOTE_COLUMNS).write.mode("overwrite").parquet(out)
        state = spark.read.schema(FILLED_QUOTE_SCHEMA).parquet(out)
        if last is not None:
            state = state.unionByName(last.select("id", "bid", "ask"), allowMissingColumns=True)
        order = F.struct(F.col("seq").isNotNull(), "received_at", "seq")
        state.groupBy("id").agg(F.max_by(F.struct("bid", "ask"), order).alias("m")).select("id", "m.*").write.mode(
            "overwrite"
        ).parquet(f"{root}/last/v={batch_id}")

    quotes = message_stream(spark, landing, QUOTE_STREAM_SCHEMA, max_files_per_trigger)
    return (
        quotes.writeStream.foreachBatch(fill).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def read_filled_quotes(spark: SparkSession, root: str) -> DataFrame:
    """All quotes filled so far."""
    return spark.read.schema(f"{FILLED_QUOTE_SCHEMA}, batch_id long").parquet(f"{root}/filled").select(*FILLED_QUOTE_COLUMNS)


# --------------------------------------------------------------------------------------------------
# Latest quote per instrument: an idempotent, versioned upsert
# --------------------------------------------------------------------------------------------------

LATEST_COLUMNS = ["id", "seq", "timestamp", "bid", "ask"]


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_by_time(df: DataFrame) -> DataFrame:
    """Per id, the message with the greatest (timestamp, seq)."""
    picked = df.groupBy("id").agg(
        F.max_by(F.struct(*LATEST_COLUMNS[1:]), F.struct("timestamp", "seq")).alias("__m")
    )
    return picked.select("id", *[F.col(f"__m.{c}").alias(c) for c in LATEST_COLUMNS[1:]])


def read_keyed_table(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a versioned keyed table (optionally older than ``before``)."""
    versions = [v for v in _versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{root}/v={versions[-1]}")


def upsert_latest_quotes(spark: SparkSession, landing: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``root`` holding the latest quote of every instrument, upserted per micro-batch.

    Batch ``n`` merges its messages into version ``n-1`` and writes version ``n`` (``<root>/v=<n>``);
    a replayed batch rewrites the same version, so restarts neither lose nor double anything.  A late
    older quote never replaces a newer one.  The table holds one row per instrument.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        incoming = batch.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(*LATEST_COLUMNS)
        current = read_keyed_table(spark, root, before=batch_id)
        rows = incoming if current is None else current.select(*LATEST_COLUMNS).unionByName(incoming)
        latest_by_time(rows).write.mode("overwrite").parquet(f"{root}/v={batch_id}")

    quotes = message_stream(spark, landing, QUOTE_STREAM_SCHEMA, max_files_per_trigger)
    return (
        quotes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


# --------------------------------------------------------------------------------------------------
# Minute bars with late-trade dropping
# --------------------------------------------------------------------------------------------------

LATE_TRADE_MS = 600_000
BAR_STATE = "id long, minute_start long, open_key struct<timestamp:long,seq:long>, open double, " \
            "close_key struct<timestamp:long,seq:long>, close double, high double, low double, " \
            "volume double, n_trades long"


def _partial_bars(trades: DataFrame) -> DataFrame:
    key = F.struct("timestamp", "seq")
    return trades.groupBy("id", floor_to("timestamp", MS_PER_MINUTE).alias("minute_start")).agg(
        F.min(key).alias("open_key"), F.min_by("price", key).alias("open"),
        F.max(key).alias("close_key"), F.max_by("price", key).alias("close"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("volume"), F.count(F.lit(1)).alias("n_trades"),
    )


def _merge_bars(a: DataFrame, b: DataFrame) -> DataFrame:
    both = a.unionByName(b)
    return both.groupBy("id", "minute_start").agg(
        F.min("open_key").alias("open_key"), F.min_by("open", "open_key").alias("open"),
        F.max("close_key").alias("close_key"), F.max_by("close", "close_key").alias("close"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("n_trades").alias("n_trades"),
    )


BAR_COLUMNS = ["id", "minute_start", "open", "high", "low", "close", "volume", "n_trades"]


def stream_minute_bars(spark: SparkSession, landing: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One-minute bars per instrument in event time; trades arriving too late are dropped.

    A trade is late when its time is more than ``LATE_TRADE_MS`` below the largest trade time received
    strictly before it (arrival order: received_at, seq).  The running maximum is exact whatever the
    batch sizes: inside a batch it is a sliced prefix scan, across batches it is carried in the
    state.  A bar is emitted to ``<root>/bars/batch_id=<n>`` once no later trade can reach it; open
    bars and the running maximum are kept in ``<root>/state/v=<n>``; dropped trades are reported in
    ``<root>/late/batch_id=<n>``.  Every batch's output is keyed by its id, so replays are idempotent; an empty micro-batch (the
    stream's own watermark bookkeeping) changes nothing and writes nothing.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        prev = read_keyed_table(spark, f"{root}/state", before=batch_id)
        prev_max = None
        open_bars = None
        if prev is not None:
            prev_max = prev.agg(F.max("max_ts")).first()[0]
            open_bars = prev.where(F.col("minute_start").isNotNull()).drop("max_ts")
        new = first_deliveries(batch, f"{root}/messages", batch_id)
        trades = new.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull() & F.col("price").isNotNull())
        initial = F.lit(prev_max).cast("long") if prev_max is not None else None
        flagged = running_max_before(
            trades, ["received_at", "seq"], "timestamp",
            F.floor(F.unix_micros("received_at") / F.lit(60_000_000)), "__max_before", initial,
        )
        late = F.coalesce(F.col("timestamp") < F.col("__max_before") - F.lit(LATE_TRADE_MS), F.lit(False))
        flagged = flagged.withColumn("__late", late)
        flagged.persist()
        flagged.where("__late").drop("__late", "__max_before").write.mode("overwrite").parquet(
            f"{root}/late/batch_id={batch_id}"
        )
        kept = flagged.where(~F.col("__late"))
        new_max = flagged.agg(F.max("timestamp")).first()[0]
        max_ts = max([v for v in (prev_max, new_max) if v is not None], default=None)
        bars = _partial_bars(kept)
        if open_bars is not None:
            bars = _merge_bars(open_bars.select(*bars.columns), bars)
        bars = bars.persist()
        if max_ts is not None:
            final = F.col("minute_start") + F.lit(MS_PER_MINUTE) <= F.lit(max_ts - LATE_TRADE_MS)
        else:
            final = F.lit(False)
        bars.where(final).select(*BAR_COLUMNS).write.mode("overwrite").parquet(f"{root}/bars/batch_id={batch_id}")
        still_open = bars.where(~final).withColumn("max_ts", F.lit(max_ts).cast("long"))
        marker = spark.createDataFrame([(max_ts,)], "max_ts long")
        still_open.unionByName(marker, allowMissingColumns=True).write.mode("overwrite").parquet(
            f"{root}/state/v={batch_id}"
        )
        bars.unpersist()
        flagged.unpersist()

    trades = message_stream(spark, landing, TRADE_STREAM_SCHEMA, max_files_per_trigger)
    return (
        trades.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def read_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars emitted so far plus the bars still open in the latest state (the whole stream's result)."""
    emitted = spark.read.schema(
        "id long, minute_start long, open double, high double, low double, close double, volume double, "
        "n_trades long, batch_id long"
    ).parquet(f"{root}/bars").select(*BAR_COLUMNS)
    state = read_keyed_table(spark, f"{root}/state")
    if state is None:
        return emitted
    return emitted.unionByName(state.where(F.col("minute_start").isNotNull()).select(*BAR_COLUMNS))


# --------------------------------------------------------------------------------------------------
# As-of join of a trade stream to a quote stream, corrected as late quotes arrive
# --------------------------------------------------------------------------------------------------

MATCH_COLUMNS = ["seq", "id", "timestamp", "price", "quantity", "quote_seq", "quote_timestamp", "bid", "ask"]
_MATCH_SCHEMA = ("seq long, id long, timestamp long, price double, quantity double, quote_seq long, "
                 "quote_timestamp long, bid double, ask double, batch_id long")


def _best_matches(rows: DataFrame) -> DataFrame:
    """Per trade seq, its best match row: latest quote time, then largest quote seq."""
    best = rows.groupBy("seq").agg(
        F.max_by(F.struct(*MATCH_COLUMNS[1:]), F.struct(
            F.coalesce(F.col("quote_timestamp"), F.lit(-(2**62))), F.coalesce(F.col("quote_seq"), F.lit(-(2**62)))
        )).alias("__m")
    )
    return best.select("seq", *[F.col(f"__m.{c}").alias(c) for c in MATCH_COLUMNS[1:]])


def stream_trade_quote_asof(spark: SparkSession, trade_landing: str, quote_landing: str, root: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Attach to every streamed trade its instrument's prevailing quote in event time.

    Both feeds arrive as one stream (a union, tagged by kind), and each micro-batch adds its new messages
    to ``<root>/messages``.  It then appends match rows to ``<root>/matches``: new trades matched against
    the quotes so far, and corrections for earlier trades whose match a newly arrived quote improves,
    however late that quote is.  A match only ever improves, so a trade's current match is its best row.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        first_deliveries(batch, f"{root}/messages", batch_id, ["kind", "seq"])
        messages = message_log(spark, f"{root}/messages", batch, batch_id)
        own = F.col("batch_id") == batch_id
        quotes = messages.where(F.col("kind") == "quote")
        trades = messages.where(F.col("kind") == "trade")
        quote_columns, trade_columns = ["seq", "id", "timestamp", "bid", "ask"], ["seq", "id", "timestamp", "price", "quantity"]
        all_quotes, new_q = quotes.select(*quote_columns), quotes.where(own).select(*quote_columns)
        older, fresh = trades.where(~own).select(*trade_columns), trades.where(own).select(*trade_columns)
        reach = new_q.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).groupBy("id").agg(
            F.min("timestamp").alias("__from")
        )
        touched = older.join(reach, "id").where(F.col("timestamp") >= F.col("__from")).drop("__from")
        # Only quotes of instruments traded in this batch, up to its latest trade time, can match its trades.
        latest_trade = fresh.agg(F.max("timestamp")).first()[0]
        traded = fresh.where(F.col("id").isNotNull()).select("id").distinct()
        candidates = all_quotes.join(traded, "id", "left_semi").where(F.col("timestamp") <= F.lit(latest_trade))
        spec = dict(key="id", time="timestamp", right_cols=["seq", "timestamp", "bid", "ask"],
                    right_names=["quote_seq", "quote_timestamp", "bid", "ask"], tie="seq")
        matched_new = asof_join(fresh, candidates, **spec)
        rematched = asof_join(touched, new_q, **spec).where(F.col("quote_seq").isNotNull())
        matched_new.unionByName(rematched).select(*MATCH_COLUMNS).write.mode("overwrite").parquet(
            f"{root}/matches/batch_id={batch_id}"
        )

    quotes = message_stream(spark, quote_landing, QUOTE_STREAM_SCHEMA, max_files_per_trigger)
    trades = message_stream(spark, trade_landing, TRADE_STREAM_SCHEMA, max_files_per_trigger)
    both = quotes.select(F.lit("quote").alias("kind"), "seq", "id", "timestamp", "bid", "ask",
                         F.lit(None).cast("double").alias("price"), F.lit(None).cast("double").alias("quantity"),
                         "received_at") \
        .unionByName(trades.select(F.lit("trade").alias("kind"), "seq", "id", "timestamp",
                                   F.lit(None).cast("double").alias("bid"), F.lit(None).cast("double").alias("ask"),
                                   "price", "quantity", "received_at"))
    return (
        both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def read_trade_quote_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every trade's current match, corrections applied."""
    return _best_matches(spark.read.schema(_MATCH_SCHEMA).parquet(f"{root}/matches").select(*MATCH_COLUMNS))
