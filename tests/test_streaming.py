"""Streams whose files land out of arrival order; all messages are made up for the tests."""

import datetime

from quayside.session import scratch_dir
from quayside.streaming.market import (
    QUOTE_STREAM_SCHEMA,
    TRADE_STREAM_SCHEMA,
    fill_quote_stream,
    read_filled_quotes,
    read_trade_quote_matches,
    stream_trade_quote_asof,
)


def _at(minutes):
    return datetime.datetime(2024, 1, 2, 12) + datetime.timedelta(minutes=minutes)


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


def test_a_message_that_lands_late_is_kept_and_replays_are_not(spark):
    root = scratch_dir(spark, "late_fill")
    first = [(1, 7, 0, 1.0, None, _at(0)), (2, 7, 1, None, 2.0, _at(60))]
    late = [(3, 7, 2, 3.0, None, _at(5)), (1, 7, 0, 1.0, None, _at(0))]
    last = [(4, 7, 3, None, None, _at(61)), (3, 7, 2, 3.0, None, _at(5))]
    for rows in (first, late, last):
        _land(spark, rows, QUOTE_STREAM_SCHEMA, f"{root}/landing")
        fill_quote_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    got = sorted((r.seq, r.bid, r.ask) for r in read_filled_quotes(spark, f"{root}/out").collect())
    assert got == [(1, 1.0, None), (2, 1.0, 2.0), (3, 3.0, 2.0), (4, 3.0, 2.0)]


def test_a_quote_of_any_lateness_corrects_a_match(spark):
    root = scratch_dir(spark, "late_asof")
    hour = 3_600_000
    _land(spark, [(1, 7, 10 * hour, 5.0, 1.0, _at(0))], TRADE_STREAM_SCHEMA, f"{root}/trades")
    for seq, ts, minutes in ((11, 1 * hour, 0), (12, 2 * hour, 900), (13, 9 * hour, 2000)):
        _land(spark, [(seq, 7, ts, 1.0, 2.0, _at(minutes))], QUOTE_STREAM_SCHEMA, f"{root}/quotes")
        stream_trade_quote_asof(spark, f"{root}/trades", f"{root}/quotes", f"{root}/out", f"{root}/checkpoint").awaitTermination()
        assert [(r.seq, r.quote_seq) for r in read_trade_quote_matches(spark, f"{root}/out").collect()] == [(1, seq)]
