"""Physical-plan checks: no Python evaluation in the hot paths, sliced windows, pruned scans."""

import contextlib
import io
import re

import pytest

from quayside.operators.fill import forward_fill
from quayside.plans import credit_events as ce
from quayside.plans import market as m


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    m.trade_quote_fill, m.trade_quote_pivot, m.asof_trade_quote_join, m.quote_gap_report, m.trade_minute_bars,
    ce.fixed_width_typed_load, ce.latest_event_snapshot, ce.duplicate_file_detection,
], ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf_dir, job):
    text = plan(job(spark, sf_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_plain_fill_is_one_window(spark):
    df = spark.createDataFrame([(1, 1, 1.0)], "k long, t long, v double")
    text = plan(forward_fill(df, ["k"], ["t"], ["v"]))
    assert len(re.findall(r"^\(\d+\) Window", text, re.M)) == 1


def test_sliced_fill_partitions_rows_by_key_and_slice(spark, sf_dir):
    text = plan(m.trade_quote_fill(spark, sf_dir))
    assert re.search(r"hashpartitioning\(id#\d+L?, __slice#\d+L?", text)
    # The event rows are never gathered into one partition; only the global output sort ranges them.
    assert "SinglePartition" not in text


def test_scans_read_only_needed_columns(spark, sf_dir):
    text = plan(m.quote_spread_daily(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("received_at" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(id), IsNotNull(timestamp), IsNotNull(bid), IsNotNull(ask)" in text
