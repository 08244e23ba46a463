"""Forward fill, pivot fill and as-of join on small hand-built series."""

from pyspark.sql import functions as F

from quayside.operators.asof import asof_join
from quayside.operators.fill import forward_fill, pivot_fill

T0 = 1546300800000
EVENT_SCHEMA = "id long, timestamp long, seq long, kind string, bid double, ask double, price double, quantity double"

# Four trades and three quotes of two instruments (times in seconds after T0).
ROWS = [
    (10, -1, 1, "quote", 37.50, 37.51, None, None),
    (10, 0, 2, "trade", None, None, 37.50, 100.0),
    (10, 1, 3, "trade", None, None, 37.51, 100.0),
    (10, 2, 4, "quote", 37.51, 37.52, None, None),
    (20, 4, 5, "trade", None, None, 12.67, 300.0),
    (10, 6, 6, "quote", 37.50, 37.51, None, None),
    (10, 7, 7, "trade", None, None, 37.50, 200.0),
]

EXPECTED_FILL = [
    (10, -1, 37.50, 37.51, None, None),
    (10, 0, 37.50, 37.51, 37.50, 100.0),
    (10, 1, 37.50, 37.51, 37.51, 100.0),
    (10, 2, 37.51, 37.52, 37.51, 100.0),
    (20, 4, None, None, 12.67, 300.0),
    (10, 6, 37.50, 37.51, 37.51, 100.0),
    (10, 7, 37.50, 37.51, 37.50, 200.0),
]

EXPECTED_PIVOT = [
    (-1, 37.50, 37.51, None, None, None, None, None, None),
    (0, 37.50, 37.51, 37.50, 100.0, None, None, None, None),
    (1, 37.50, 37.51, 37.51, 100.0, None, None, None, None),
    (2, 37.51, 37.52, 37.51, 100.0, None, None, None, None),
    (4, 37.51, 37.52, 37.51, 100.0, None, None, 12.67, 300.0),
    (6, 37.50, 37.51, 37.51, 100.0, None, None, 12.67, 300.0),
    (7, 37.50, 37.51, 37.50, 200.0, None, None, 12.67, 300.0),
]

VALUES = ["bid", "ask", "price", "quantity"]
ORDER = ["timestamp", "kind", "seq"]


def events(spark, rows=ROWS):
    data = [(i, T0 + 1000 * t if t is not None else None, s, k, b, a, p, q) for i, t, s, k, b, a, p, q in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def _rows(df, cols):
    return [tuple(r) for r in df.orderBy(*[F.col(c).asc_nulls_first() for c in ORDER]).select(*cols).collect()]


def test_fill_matches_documented_example(spark):
    for bucket in (None, F.floor(F.col("timestamp") / 2000)):
        out = forward_fill(events(spark), ["id"], ORDER, VALUES, bucket=bucket)
        got = [(i, (t - T0) // 1000, *v) for i, t, *v in _rows(out, ["id", "timestamp", *VALUES])]
        assert got == EXPECTED_FILL


def test_pivot_matches_documented_example_and_keeps_base_columns(spark):
    ev = events(spark)
    out = pivot_fill(ev, "id", ORDER, VALUES, key_values=[10, 20], bucket=F.floor(F.col("timestamp") / 3000))
    wide = [f"{k}_{m}" for k in (10, 20) for m in VALUES]
    assert out.columns == ev.columns + wide
    got = [((t - T0) // 1000, *v) for t, *v in _rows(out, ["timestamp", *wide])]
    assert got == EXPECTED_PIVOT
    assert _rows(out, ev.columns) == _rows(ev, ev.columns)


def test_fill_ties_nulls_and_slices(spark):
    rows = [
        (1, None, 1, "quote", 1.0, None, None, None),  # null time sorts first
        (1, 5, 3, "trade", None, None, 9.0, 1.0),
        (1, 5, 2, "quote", 2.0, 2.5, None, None),  # same time: quote before trade
        (1, 5, 4, "quote", None, 3.0, None, None),  # one-sided quote
        (None, 6, 5, "quote", 7.0, 7.5, None, None),  # null id is its own group
        (None, 9, 6, "trade", None, None, 1.0, 1.0),
        (1, 30, 7, "trade", None, None, None, 2.0),  # several empty slices later
        (1, 30, 7, "trade", None, None, None, 2.0),  # replayed row
    ]
    ev = events(spark, rows)
    plain = forward_fill(ev, ["id"], ORDER, VALUES)
    sliced = forward_fill(ev, ["id"], ORDER, VALUES, bucket=F.floor(F.col("timestamp") / 4000))
    cols = ev.columns
    assert _rows(plain, cols) == _rows(sliced, cols)
    got = {(r.seq): (r.bid, r.ask, r.price, r.quantity) for r in sliced.collect()}
    assert got[1] == (1.0, None, None, None)
    assert got[2] == (2.0, 2.5, None, None)
    assert got[3] == (2.0, 3.0, 9.0, 1.0)  # both quotes at t=5 come before the trade
    assert got[4] == (2.0, 3.0, None, None)
    assert got[6] == (7.0, 7.5, 1.0, 1.0)
    assert got[7] == (2.0, 3.0, 9.0, 2.0)
    assert sliced.count() == len(rows)


def test_fill_is_idempotent_and_ignores_partitioning(spark):
    ev = events(spark)
    once = forward_fill(ev.repartition(3), ["id"], ORDER, VALUES, bucket=F.floor(F.col("timestamp") / 2000))
    twice = forward_fill(once.repartition(5), ["id"], ORDER, VALUES, bucket=F.floor(F.col("timestamp") / 5000))
    assert _rows(once, ev.columns) == _rows(twice, ev.columns)


def test_asof_join_prefers_latest_time_then_largest_seq(spark):
    trades = spark.createDataFrame(
        [(1, 10, 100), (2, 10, 105), (3, 10, 99), (4, None, 105), (5, 11, 200), (6, 10, None)],
        "seq long, id long, timestamp long",
    )
    quotes = spark.createDataFrame(
        [(11, 10, 100, 1.0), (12, 10, 100, 2.0), (13, 10, 104, None), (14, 10, None, 9.0), (15, None, 100, 8.0),
         (16, 11, 201, 5.0)],
        "seq long, id long, timestamp long, bid double",
    )
    out = asof_join(trades, quotes, "id", "timestamp", ["seq", "bid"], ["quote_seq", "bid"], tie="seq", bucket_ms=3)
    got = {r.seq: (r.quote_seq, r.bid) for r in out.collect()}
    assert got == {1: (12, 2.0), 2: (13, None), 3: (None, None), 4: (None, None), 5: (None, None), 6: (None, None)}


def test_empty_inputs_and_no_wide_columns(spark):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    assert forward_fill(empty, ["id"], ORDER, VALUES, bucket=F.floor(F.col("timestamp") / 1000)).count() == 0
    ev = events(spark)
    assert pivot_fill(ev, "id", ORDER, VALUES, key_values=[]).columns == ev.columns
    quotes_only = ev.where("kind = 'quote'")
    trades_none = ev.where("kind = 'nothing'")
    out = asof_join(trades_none.select("seq", "id", "timestamp"), quotes_only, "id", "timestamp", ["bid"], tie="seq")
    assert out.count() == 0
    lonely = asof_join(ev.where("kind = 'trade'").select("seq", "id", "timestamp"), trades_none, "id", "timestamp",
                       ["bid"], tie="seq")
    assert lonely.count() == 4 and lonely.where("bid IS NOT NULL").count() == 0
