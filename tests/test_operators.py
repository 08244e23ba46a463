"""Small operators: typed event projection with a mapping, SQL over named frames, alignment."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quayside.operators.align import align_to_schema
from quayside.operators.sql import sql_over
from quayside.sources.events import QUOTE_SCHEMA, TRADE_SCHEMA, event_union, typed_event_scan


def test_typed_event_scan_maps_and_casts(spark):
    raw = spark.createDataFrame([("7", 1000, "1.5", None, 99), (None, None, None, "2", 100)],
                                "instrument string, ts long, b string, a string, n long")
    out = typed_event_scan(raw, QUOTE_SCHEMA, {"id": "instrument", "timestamp": F.col("ts"), "bid": "b", "ask": "a"},
                           keep=("n",))
    assert out.schema.fieldNames() == ["n", "id", "timestamp", "bid", "ask"]
    assert out.schema["id"].dataType == LongType() and out.schema["bid"].dataType == DoubleType()
    assert [tuple(r) for r in out.orderBy("n").collect()] == [(99, 7, 1000, 1.5, None), (100, None, None, None, 2.0)]


def test_event_union_pads_missing_columns(spark):
    t = spark.createDataFrame([(1, 10, 1.0, 2.0)], TRADE_SCHEMA)
    q = spark.createDataFrame([(1, 11, 3.0, 4.0), (1, 11, 3.0, 4.0)], QUOTE_SCHEMA)
    out = event_union(t, q)
    assert out.columns == ["id", "timestamp", "price", "quantity", "bid", "ask"]
    assert out.count() == 3 and out.where("price IS NULL").count() == 2


def test_sql_over_named_frames(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    b = spark.createDataFrame([(2, 5.0)], "k long, w double")
    out = sql_over(spark, "SELECT a.k, v, w FROM {a} a LEFT JOIN {b} b ON a.k = b.k", a=a, b=b)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", None), (2, "y", 5.0)]


def test_align_reports_extra_columns_and_pads_missing(spark):
    df = spark.createDataFrame([(1, "2.5", True)], "k long, amount string, extra boolean")
    target = StructType([StructField("k", LongType()), StructField("amount", DoubleType()),
                         StructField("load_date", StringType())])
    aligned, extra = align_to_schema(df, target)
    assert extra == ["extra"]
    assert [tuple(r) for r in aligned.collect()] == [(1, 2.5, None)]
    with pytest.raises(ValueError):
        align_to_schema(df, target, allow_missing=False)
