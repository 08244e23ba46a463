"""Exposure across feeds against brute force over Python's own XML parser, and feed reports against SQL."""

from collections import Counter, defaultdict

import pytest

from quayside.operators.trees import subtree_values
from quayside.plans import credit_events as ce
from quayside.plans import exposures as x
from quayside.plans import group_risk as g
from quayside.session import read_table
from tests.test_exposures import _close, _exposures, _limits, _num, documents


def used_by(documents):
    used = defaultdict(float)
    for e in _exposures(documents):
        used[e["vd"], e["party"], e["ccy"]] += e["amount"] or 0.0
    return used


def caps(documents):
    for _, vd, root in documents:
        for lim in root.iter("Limit"):
            cap = lim.find("Cap")
            hard = _num(cap.findtext("Hard"), float) if cap is not None else None
            if hard is not None and cap.get("ccy"):
                yield vd, _num(lim.findtext("Id"), int), _num(lim.findtext("CounterpartyId"), int), cap.get("ccy"), hard


def test_limit_headroom(spark, sf_dir, documents):
    used, hard = used_by(documents), defaultdict(dict)
    for vd, limit, cp, ccy, cap in caps(documents):
        if cp is not None:
            own = hard[vd, cp, ccy]
            own[limit] = max(cap, own.get(limit, cap))
    got = {(r.value_date, r.counterparty_id, r.ccy): (r.exposure, r.headroom) for r in g.limit_headroom_by_counterparty(spark, sf_dir).collect()}
    assert got.keys() == hard.keys() and got
    for key, own in hard.items():
        assert _close(got[key][0], used.get(key, 0.0)) and _close(got[key][1], min(own.values()) - used.get(key, 0.0))


def test_limit_tree_exposure(spark, sf_dir, documents):
    used, limits, covers, hard = used_by(documents), _limits(documents), defaultdict(set), {}
    for _, vd, root in documents:
        for lim in root.iter("Limit"):
            cp, node, seen = _num(lim.findtext("CounterpartyId"), int), _num(lim.findtext("Id"), int), set()
            while cp is not None and (vd, node) in limits and node not in seen:
                seen.add(node)
                covers[vd, node].add(cp)
                node = limits[vd, node]["parent"]
    for vd, limit, _, ccy, cap in caps(documents):
        hard[vd, limit, ccy] = max(cap, hard.get((vd, limit, ccy), cap))
    got = {(r.value_date, r.limit_id, r.ccy): r for r in g.limit_tree_exposure(spark, sf_dir).collect()}
    assert got.keys() == hard.keys() and any(len(c) > 1 for c in covers.values())
    for (vd, limit, ccy), cap in hard.items():
        r, own = got[vd, limit, ccy], covers[vd, limit]
        assert r.hard == cap and r.n_counterparties == len(own) and r.exceeded == (r.exposure > cap)
        assert _close(r.exposure, sum(used.get((vd, cp, ccy), 0.0) for cp in own))


def test_values_reach_the_top_of_chains_and_go_round_cycles(spark):
    rows = [("a", i, i - 1 if i else None) for i in range(100)] + [("b", 1, 2), ("b", 2, 3), ("b", 3, 1), ("b", 4, 3), ("b", 5, 9)]
    nodes = spark.createDataFrame(rows, "scope string, node int, parent int")
    values = spark.createDataFrame([("a", 99, 7), ("a", 50, 8), ("a", 50, 7), ("b", 4, 5), ("b", 1, 6), ("b", 5, 1)], "scope string, node int, value int")
    got = sorted(map(tuple, subtree_values(nodes, values, ["scope"], "node", "parent", "value").collect()))
    chain = [("a", i, 7) for i in range(100)] + [("a", i, 8) for i in range(51)]
    assert got == sorted(chain + [("b", i, v) for i in (1, 2, 3) for v in (5, 6)] + [("b", 4, 5), ("b", 5, 1)])


def test_connected_exposure_adds_up(spark, sf_dir):
    groups = {(r.bank_code, r.local_party_id): r.group_id for r in ce.party_contract_groups(spark, sf_dir).collect()}
    resolved = [(r.counterparty_id, groups.get((r.bank_code, r.local_party_id))) for r in ce.feed_party_resolution(spark, sf_dir).collect()]
    heads, group_of = {}, {}
    for cp, group in sorted((c, k) for c, k in resolved if c is not None and k is not None):
        group_of[cp] = heads.setdefault(group, cp)
    expected = defaultdict(lambda: [0, 0, 0.0])
    for r in x.exposure_by_counterparty(spark, sf_dir).collect():
        own = expected[r.value_date, group_of.get(r.party_id, r.party_id), r.ccy]
        own[0] += r.party_id is not None
        own[1] += r.n_exposures
        own[2] += r.total_amount or 0.0
    got = {(r.value_date, r.group_id, r.ccy): r for r in g.connected_party_exposure(spark, sf_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (parties, n, total) in expected.items():
        assert (got[key].n_counterparties, got[key].n_exposures) == (parties, n) and _close(got[key].total_amount or 0.0, total)


def test_ratings_of_the_value_date(spark, sf_dir):
    loads = defaultdict(list)
    for r in read_table(spark, sf_dir, "wh_counterparty").collect():
        loads[r.counterparty_id].append((int(r.load_date), r.rating))
    expected = defaultdict(lambda: [0, 0.0])
    for r in x.exposure_by_counterparty(spark, sf_dir).collect():
        known = [load for load in loads[r.party_id] if load[0] <= r.value_date]
        own = expected[r.value_date, max(known, key=lambda k: k[0])[1] if known else None, r.ccy]
        own[0] += r.n_exposures
        own[1] += r.total_amount or 0.0
    got = {(r.value_date, r.rating, r.ccy): (r.n_exposures, r.total_amount) for r in g.exposure_by_rating_at_date(spark, sf_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == n and _close(got[k][1] or 0.0, total) for k, (n, total) in expected.items())


def test_counterparty_risk_view(spark, sf_dir, documents):
    ids = defaultdict(set)
    for e in _exposures(documents):
        ids[e["party"], e["vd"]].add(e["id"])
    last = {cp: max(d for c, d in ids if c == cp) for cp, _ in ids}
    breaches = Counter((r.counterparty_id, r.value_date) for r in x.limit_utilization(spark, sf_dir).collect() if r.status == "breach")
    party = {(r.bank_code, r.local_party_id): r.counterparty_id for r in ce.feed_party_resolution(spark, sf_dir).collect()}
    events = defaultdict(list)
    for r in ce.latest_event_snapshot(spark, sf_dir).collect():
        events[party[r.bank_code, r.local_party_id]].append(r)
    rows = g.counterparty_risk_view(spark, sf_dir).collect()
    assert len(rows) == read_table(spark, sf_dir, "src_counterparty").count() and any(r.n_events for r in rows)
    for r in rows:
        cp, date, own = r.counterparty_id, last.get(r.counterparty_id), events[r.counterparty_id]
        disputed = [e.amount or 0 for e in own if e.disputed]
        expected = (cp, date, len(ids[cp, date] - {None}), breaches[cp, date], len(own), len(disputed), sum(disputed))
        assert tuple(r) == expected


def test_exposures_without_limit(spark, sf_dir, documents):
    limits = {(vd, cp, ccy) for _, vd, root in documents for lim in root.iter("Limit") for cp in [_num(lim.findtext("CounterpartyId"), int)]
              for ccy in [lim.find("Cap").get("ccy") if lim.find("Cap") is not None else None]}
    expected = defaultdict(set)
    for e in _exposures(documents):
        key = (e["vd"], e["party"], e["ccy"])
        if None not in key and key not in limits:
            expected[key].add(e["id"])
    got = {tuple(r)[:3]: r.n_exposures for r in g.exposures_without_limit(spark, sf_dir).collect()}
    assert got == {k: len(v - {None}) for k, v in expected.items()} and got
    assert not {t.name for t in spark.catalog.listTables()} & {"tmp_exposure", "tmp_limit"}


def test_connected_groups_are_not_broadcast(spark, small_dir):
    plan = g.connected_party_exposure(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan
