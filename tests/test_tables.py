"""Drift report, change capture, warehouse writes and graph operators on small built tables."""

import os
import random
import tempfile

import pytest

from quayside.operators.cdc import change_capture, merge_by_key
from quayside.operators.components import bipartite_components
from quayside.operators.trees import tree_rollup
from quayside.sinks.files import write_json_folder

CASES = [
    ("same", ["id", "name"], {}),
    ("appended", ["id", "name", "zip"], {"zip": "missing_in_target"}),
    ("inserted", ["id", "city", "name"], {"city": "missing_in_target", "name": "moved"}),
    ("dropped", ["id"], {"name": "missing_in_source"}),
    ("upper", ["ID", " NAME ", "ZIP"], {"zip": "missing_in_target"}),
    ("swapped", ["name", "id"], {"name": "moved", "id": "moved"}),
]


def test_change_capture_and_merge(spark):
    src = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (4, "d ", 4.0)], "k long, name string, lim double")
    tgt = spark.createDataFrame([(1, "a", 1.0), (2, "B", None), (3, "c", 3.0)], "k long, name string, lim double")
    got = {r.k: (r.change, r.changed_columns) for r in change_capture(src, tgt, "k", ["name", "lim"]).collect()}
    assert got == {1: ("unchanged", []), 2: ("updated", ["name"]), 3: ("deleted", []), 4: ("inserted", [])}
    merged = merge_by_key(tgt, src, "k")
    once = sorted(tuple(r) for r in merged.collect())
    assert once == [(1, "a", 1.0, True), (2, "b", None, True), (3, "c", 3.0, False), (4, "d ", 4.0, True)]
    twice = sorted(tuple(r) for r in merge_by_key(merged, src, "k", flag="in_source").collect())
    assert twice == once


def test_json_folder_refuses_to_overwrite(spark):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, None), (2, "x")], "k long, v string")
    path = write_json_folder(df, dest, "entity", "20240101", single_file=True)
    assert path == os.path.join(dest, "entity_20240101")
    with pytest.raises(Exception):
        write_json_folder(df, dest, "entity", "20240101")
    assert sorted(tuple(r) for r in spark.read.schema(df.schema).json(path).collect()) == [(1, None), (2, "x")]
    with pytest.raises(ValueError):
        write_json_folder(df, dest, "entity", None)


def test_components_match_union_find(spark):
    edges = [("p1", "c1"), ("p2", "c1"), ("p3", "c2"), ("p4", "c2"), ("p4", "c3"), ("p5", "c3"), ("p6", "c4"),
             ("p9", "c5"), ("p8", "c5"), ("p7", "c6"), ("p8", "c6")]
    df = spark.createDataFrame(edges, "party string, contract string")
    got = {r.party: r.component for r in bipartite_components(df, "party", "contract").collect()}
    assert got == {"p1": "p1", "p2": "p1", "p3": "p3", "p4": "p3", "p5": "p3", "p6": "p6",
                   "p7": "p7", "p8": "p7", "p9": "p7"}


def test_components_of_long_chains_take_few_shuffled_rounds(spark, caplog):
    rng, edges = random.Random(3), []
    for chain in range(4):
        parties = rng.sample(range(chain * 1000, chain * 1000 + 300), 300)
        edges += [(p, chain * 1000 + i + end) for i, p in enumerate(parties) for end in (0, 1)]
    df = spark.createDataFrame(edges, "party long, contract long")
    with caplog.at_level("INFO", logger="quayside.operators.components"):
        found = bipartite_components(df, "party", "contract")
    assert {(r.party, r.component) for r in found.collect()} == {(p, p // 1000 * 1000) for p, _ in edges}
    assert 0 < len([m for m in caplog.messages if "components round" in m]) <= 8
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_tree_rollup_with_absent_parent_and_cycle(spark):
    nodes = [(1, 1, None), (1, 2, 1), (1, 3, 2), (1, 4, 1), (1, 5, 99),  # 99 is absent: 5 is a root
             (1, 6, 7), (1, 7, 6), (1, 8, 6),  # 6 and 7 form a cycle; 8 leads into it
             (2, 2, None), (2, 3, 2)]
    df = spark.createDataFrame(nodes, "d long, id long, parent long")
    got = {(r.d, r.id): (r.root, r.depth, r.n_descendants) for r in tree_rollup(df, ["d"], "id", "parent").collect()}
    assert got[(1, 1)] == (1, 0, 3)
    assert got[(1, 2)] == (1, 1, 1)
    assert got[(1, 3)] == (1, 2, 0)
    assert got[(1, 5)] == (5, 0, 0)
    assert got[(1, 6)][:2] == (None, None) and got[(1, 8)][:2] == (None, None)
    assert got[(2, 3)] == (2, 1, 0)


def test_json_folder_keeps_microseconds(spark):
    import datetime

    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ts = datetime.datetime(2024, 3, 1, 12, 30, 45, 123456)
    df = spark.createDataFrame([(1, ts)], "k long, t timestamp")
    path = write_json_folder(df, dest, "entity", "20240301")
    back = spark.read.schema(df.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    assert back.first().t == ts
