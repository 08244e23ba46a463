"""Every job with a DuckDB statement of its result matches that statement over the same tables."""

import pytest

from quayside.plans import counterparty as cp
from quayside.plans import credit_events as ce
from quayside.plans import market as m
from tests.compare import assert_matches_sql

CASES = [
    (m.trade_quote_fill, m.TRADE_QUOTE_FILL_SQL, True),
    (m.trade_quote_pivot, m.TRADE_QUOTE_PIVOT_SQL, True),
    (m.quote_forward_fill, m.QUOTE_FORWARD_FILL_SQL, False),
    (m.asof_trade_quote_join, m.ASOF_TRADE_QUOTE_SQL, False),
    (m.quote_dedup, m.QUOTE_DEDUP_SQL, False),
    (m.trade_dedup, m.TRADE_DEDUP_SQL, False),
    (m.quote_validation, m.QUOTE_VALIDATION_SQL, False),
    (m.quote_spread_daily, m.QUOTE_SPREAD_DAILY_SQL, False),
    (m.quote_twap_daily, m.QUOTE_TWAP_DAILY_SQL, False),
    (m.trade_minute_bars, m.TRADE_MINUTE_BARS_SQL, False),
    (m.trade_vwap_daily, m.TRADE_VWAP_DAILY_SQL, False),
    (m.quote_gap_report, m.QUOTE_GAP_REPORT_SQL, False),
    (m.top_instruments_by_notional, m.TOP_INSTRUMENTS_BY_NOTIONAL_SQL, True),
    (m.trade_price_outliers, m.TRADE_PRICE_OUTLIERS_SQL, False),
    (m.trade_slippage_daily, m.TRADE_SLIPPAGE_DAILY_SQL, False),
    (m.instrument_enriched_trades, m.INSTRUMENT_ENRICHED_TRADES_SQL, False),
    (m.late_row_report, m.LATE_ROW_REPORT_SQL, False),
    (m.distinct_keys, m.DISTINCT_KEYS_SQL, False),
    (m.time_sort, m.TIME_SORT_SQL, True),
    (m.event_union_job, m.EVENT_UNION_SQL, False),
    (m.typed_quote_scan, m.TYPED_QUOTE_SCAN_SQL, False),
    (ce.feed_scan, ce.FEED_SCAN_SQL, False),
    (ce.feed_trim, ce.FEED_TRIM_SQL, False),
    (ce.feed_load_audit, ce.FEED_LOAD_AUDIT_SQL, False),
    (ce.fixed_width_ingest, ce.FIXED_WIDTH_INGEST_SQL, False),
    (ce.fixed_width_quarantine, ce.FIXED_WIDTH_QUARANTINE_SQL, False),
    (ce.fixed_width_typed_load, ce.FIXED_WIDTH_TYPED_LOAD_SQL, False),
    (ce.latest_event_snapshot, ce.LATEST_EVENT_SNAPSHOT_SQL, False),
    (ce.event_status_daily_counts, ce.EVENT_STATUS_DAILY_COUNTS_SQL, False),
    (ce.event_status_transitions, ce.EVENT_STATUS_TRANSITIONS_SQL, False),
    (ce.dispute_amount_by_bank, ce.DISPUTE_AMOUNT_BY_BANK_SQL, False),
    (ce.party_dispute_rate, ce.PARTY_DISPUTE_RATE_SQL, False),
    (ce.event_duration_stats, ce.EVENT_DURATION_STATS_SQL, False),
    (ce.duplicate_file_detection, ce.DUPLICATE_FILE_DETECTION_SQL, False),
    (ce.feed_party_resolution, ce.FEED_PARTY_RESOLUTION_SQL, False),
    (ce.feed_snapshot_gaps, ce.FEED_SNAPSHOT_GAPS_SQL, False),
    (cp.schema_drift_report, cp.SCHEMA_DRIFT_REPORT_SQL, False),
    (cp.drift_capture_history, cp.DRIFT_CAPTURE_HISTORY_SQL, False),
    (cp.counterparty_change_capture, cp.COUNTERPARTY_CHANGE_CAPTURE_SQL, False),
    (cp.counterparty_versions, cp.COUNTERPARTY_VERSIONS_SQL, False),
    (cp.null_pad_align, cp.NULL_PAD_ALIGN_SQL, False),
    (cp.json_sink, cp.SRC_COUNTERPARTY_SQL, False),
    (cp.delimited_counterparty_table, cp.DELIMITED_TABLE_SINK_SQL, False),
    (cp.create_counterparty_table, cp.WH_COUNTERPARTY_SQL, False),
    (cp.counterparty_limit_probe, cp.LIMIT_PROBE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql, ordered):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql, ordered=ordered)


# The odd tables are small copies with nulls, repeated rows and repeated keys.
ODD = [c for c in CASES if c[0] not in (cp.json_sink, cp.delimited_counterparty_table)]


@pytest.mark.parametrize("job,sql,ordered", ODD, ids=[c[0].__name__ for c in ODD])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, ordered=ordered)
