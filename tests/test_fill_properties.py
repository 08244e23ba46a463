"""Property test: the sliced forward fill equals a brute-force fill on random small series."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.operators.fill import forward_fill



def maybe(strategy):
    return st.one_of(st.none(), strategy)


rows = st.lists(
    st.tuples(maybe(st.integers(1, 3)), maybe(st.integers(0, 40)), st.integers(0, 10**6),
              maybe(st.floats(-5, 5, allow_nan=False)), maybe(st.floats(-5, 5, allow_nan=False))),
    min_size=0, max_size=40,
)


def brute(data):
    df = pd.DataFrame(data, columns=["k", "t", "s", "a", "b"])
    df = df.drop_duplicates(subset=["s"])
    out = {}
    for _, g in df.groupby(df["k"].astype("object").where(df["k"].notna(), "null"), dropna=False):
        g = g.assign(_tn=g["t"].isna()).sort_values(["_tn", "t", "s"], ascending=[False, True, True])
        last = {"a": None, "b": None}
        for r in g.itertuples(index=False):
            for c in ("a", "b"):
                v = getattr(r, c)
                if v is not None and not (isinstance(v, float) and math.isnan(v)):
                    last[c] = v
            out[r.s] = (last["a"], last["b"])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.integers(1, 15))
def test_sliced_fill_equals_brute_force(spark, data, width):
    seen, unique = set(), []
    for r in data:
        if r[2] not in seen:
            seen.add(r[2])
            unique.append(r)
    df = spark.createDataFrame(unique, "k long, t long, s long, a double, b double")
    out = forward_fill(df, ["k"], ["t", "s"], ["a", "b"], bucket=F.floor(F.col("t") / width))
    got = {r.s: (r.a, r.b) for r in out.collect()}
    assert got == brute(unique)
