"""Single odd values must not stop a job or change other rows."""

from quayside.operators.trees import tree_rollup
from quayside.plans.exposures import convert_to_json, limit_usage
from quayside.session import scratch_dir
from quayside.sources.xml_docs import exposure_elements, limit_elements, parse_documents

LIMITS_ONLY = (
    "<root><ValueDate>20240102</ValueDate><ArrayOfLimits><Limit><Id>1</Id><CounterpartyId>5</CounterpartyId>"
    '<Cap ccy="EUR"><Soft>0</Soft><Hard>0</Hard></Cap></Limit></ArrayOfLimits></root>'
)


def test_deep_chains_and_cycles(spark):
    chain = [("d", i, i - 1 if i else None) for i in range(5000)]
    cycles = [("c", 1, 1), ("c", 2, 3), ("c", 3, 2), ("c", 4, 3), ("c", 5, 99), ("c", 6, 5)]
    out = tree_rollup(spark.createDataFrame(chain + cycles, "day string, id long, parent long"), ["day"], "id", "parent").collect()
    got = {(r.day, r.id): (r.root, r.depth, r.n_descendants) for r in out}
    assert all(got["d", i] == (0, i, 4999 - i) for i in range(5000))
    assert [got["c", i] for i in range(1, 7)] == [(None, None, 0), (None, None, 2), (None, None, 2), (None, None, 0), (5, 0, 1), (5, 1, 0)]


def test_documents_without_exposures_and_caps_of_zero(spark):
    docs = spark.createDataFrame([("a.xml", LIMITS_ONLY)], "file_name string, content string")
    assert convert_to_json(docs, scratch_dir(spark, "limits_only")).count() == 0
    parsed = parse_documents(docs)
    usage = limit_usage(exposure_elements(parsed), limit_elements(parsed)).collect()
    assert [(r.limit_id, r.utilization) for r in usage] == [(1, None)]
