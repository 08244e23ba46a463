"""Reports over each instrument's history, against DuckDB statements and brute force over made-up series."""

import math
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.operators.runs import previous_different
from quayside.session import read_table


def test_previous_different_value_over_long_runs(spark):
    rng = random.Random(1)
    rows, value = [], 1.0
    for t in range(4000):
        if rng.random() < 0.01:  # runs of about a hundred rows, over many slices
            value = float(rng.randint(1, 3))
        rows.append((t % 2 if t % 7 else 0, t, value))
    df = spark.createDataFrame(rows, "id long, t long, v double").repartition(5)
    expected, history = [], {0: [], 1: []}
    for i, t, v in rows:
        expected.append((i, t, v, next((x for x in reversed(history[i]) if x != v), None)))
        history[i].append(v)
    for width in (7, 100, 10_000):
        got = previous_different(df, ["id"], ["t"], "v", "before", F.floor(F.col("t") / width))
        assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[1]) == expected


def _ordered_rows(own, keys, values):
    return pa.RecordBatch.from_pydict({
        "slot_no": pa.array([0] * len(keys), pa.int64()), "own": pa.array([own] * len(keys), pa.bool_()),
        "id": pa.array(keys, pa.int64()), "price": pa.array(values, pa.float64()),
    })
