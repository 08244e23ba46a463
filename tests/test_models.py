"""Approximate aggregates within their stated error, and the dispute model on held-out events."""

from pyspark.sql import functions as F

from quayside.plans import credit_events as ce
from quayside.plans import market as m
from quayside.plans import risk_model as rm
from tests.compare import duck


def test_price_quantiles_within_rank_error(spark, sf_dir):
    got = {r.id: r for r in m.approx_trade_price_quantiles(spark, sf_dir).collect()}
    prices = duck(sf_dir, """
        SELECT id, list(price ORDER BY price) AS prices FROM (SELECT DISTINCT seq, id, price FROM trades
        WHERE id IS NOT NULL AND price IS NOT NULL) GROUP BY id""")
    assert set(got) == set(prices["id"])
    for id_, ps in zip(prices["id"], prices["prices"]):
        ps = list(ps)
        n = len(ps)
        assert got[id_].n == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = getattr(got[id_], col)
            ranks = [i + 1 for i, p in enumerate(ps) if p == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (id_, q)


def test_heavy_instruments_bounds(spark, sf_dir):
    exact = duck(sf_dir, """
        SELECT id, count(DISTINCT seq) AS c FROM quotes WHERE id IS NOT NULL GROUP BY id""")
    n = int(exact["c"].sum())
    got = {r.id: r.est_count for r in m.approx_heavy_instruments(spark, sf_dir).collect()}
    counts = dict(zip(exact["id"], exact["c"]))
    for id_, c in counts.items():
        if c >= 0.05 * n:
            assert id_ in got
        if c < 0.04 * n:
            assert id_ not in got
    for id_, est in got.items():
        assert abs(est - counts[id_]) <= 0.01 * n


def test_distinct_parties_within_five_percent(spark, sf_dir):
    got = {r.bank_code: r.n_parties for r in ce.approx_distinct_parties_by_bank(spark, sf_dir).collect()}
    exact = duck(sf_dir, ce.EXACT_DISTINCT_PARTIES_BY_BANK_SQL)
    assert set(got) == set(exact["bank_code"])
    for bank, c in zip(exact["bank_code"], exact["n_parties"]):
        assert abs(got[bank] - c) <= 0.05 * c


def test_dispute_model_scores_recent_events(spark, sf_dir):
    scores = rm.dispute_risk_model(spark, sf_dir)
    latest = ce.latest_event_snapshot(spark, sf_dir)
    recent = latest.where(F.col("snapshot_date") >= F.lit(rm.SCORE_FROM))
    assert scores.count() == recent.count()
    assert scores.where((F.col("p_dispute") < 0) | (F.col("p_dispute") > 1)).count() == 0
    labelled = scores.join(recent.select("event_id", "disputed"), "event_id").collect()
    pos = [r.p_dispute for r in labelled if r.disputed]
    neg = [r.p_dispute for r in labelled if not r.disputed]
    if len(pos) >= 50 and len(neg) >= 50:
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert wins / (len(pos) * len(neg)) >= 0.6


def test_components_job_matches_union_find(spark, sf_dir):
    got = {(r.bank_code, r.local_party_id): (r.group_id, r.group_size)
           for r in ce.party_contract_groups(spark, sf_dir).collect()}
    typed = ce.fixed_width_typed_load(spark, sf_dir).where("contract_id IS NOT NULL") \
        .select("bank_code", "local_party_id", "contract_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for b, p, c in typed:
        k = f"{b}|{p}"
        find(k)
        if c in first:
            a, z = find(k), find(first[c])
            if a != z:
                parent[max(a, z)] = min(a, z)
        else:
            first[c] = k
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    expected = {}
    for members in groups.values():
        for k in members:
            expected[tuple(k.split("|", 1))] = (min(members), len(members))
    assert got == expected
