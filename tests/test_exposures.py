"""Exposure-document analytics against brute-force versions built on Python's own XML parser."""

import math
import os
import unicodedata
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from quayside.plans import exposures as x


def _num(text, kind):
    if text is None:
        return None
    try:
        return kind(text.strip())
    except ValueError:
        return None


@pytest.fixture(scope="module")
def documents(sf_dir):
    """Accepted documents, identical content once (smallest name): [(file_name, value_date, root)]."""
    rows = pq.read_table(os.path.join(sf_dir, "xml_docs.parquet")).to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: r["file_name"]):
        first.setdefault(r["content"], r["file_name"])
    out = []
    for content, name in first.items():
        try:
            root = ET.fromstring(content)
        except ET.ParseError:
            continue
        vd = root.find("ValueDate")
        vd = _num(vd.text, int) if vd is not None else None
        if vd is not None:
            out.append((name, vd, root))
    return out


def _exposures(documents):
    for name, vd, root in documents:
        for pos, e in enumerate(root.iter("Exposure")):
            amount = e.find("Amount")
            party = e.find("Party")
            pid = party.find("Id") if party is not None else None
            pname = party.find("Name") if party is not None else None
            yield dict(file=name, vd=vd, pos=pos, id=_num(e.get("id"), int),
                       amount=_num(amount.text, float) if amount is not None else None,
                       ccy=amount.get("ccy") if amount is not None else None,
                       party=_num(pid.text, int) if pid is not None else None,
                       name=pname.text.strip() if pname is not None and pname.text else None)


def _limits(documents):
    per = {}
    for _, vd, root in documents:
        for lim in root.iter("Limit"):
            lid = _num(lim.findtext("Id"), int)
            if lid is None:
                continue
            cap = lim.find("Cap")
            rec = per.setdefault((vd, lid), {"parent": [], "cp": [], "ccy": [], "soft": [], "hard": []})
            rec["parent"].append(_num(lim.findtext("ParentId"), int))
            rec["cp"].append(_num(lim.findtext("CounterpartyId"), int))
            if cap is not None:
                rec["ccy"].append(cap.get("ccy"))
                rec["soft"].append(_num(cap.findtext("Soft"), float))
                rec["hard"].append(_num(cap.findtext("Hard"), float))

    def pick(values, f):
        values = [v for v in values if v is not None]
        return f(values) if values else None

    return {k: dict(parent=pick(v["parent"], min), cp=pick(v["cp"], min), ccy=pick(v["ccy"], min),
                    soft=pick(v["soft"], max), hard=pick(v["hard"], max)) for k, v in per.items()}


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_exposure_by_counterparty(spark, sf_dir, documents):
    expected = {}
    for e in _exposures(documents):
        n, total = expected.get((e["vd"], e["party"], e["ccy"]), (0, None))
        if e["amount"] is not None:
            total = (total or 0.0) + e["amount"]
        expected[(e["vd"], e["party"], e["ccy"])] = (n + 1, total)
    got = {(r.value_date, r.party_id, r.ccy): (r.n_exposures, r.total_amount)
           for r in x.exposure_by_counterparty(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    for k, (n, total) in expected.items():
        assert got[k][0] == n and _close(got[k][1], total), k


def test_exposure_date_delta(spark, sf_dir, documents):
    latest = {}
    for e in _exposures(documents):
        if e["id"] is None:
            continue
        key = (e["id"], e["vd"])
        if key not in latest or (e["file"], e["pos"]) > latest[key][0]:
            latest[key] = ((e["file"], e["pos"]), e["amount"])
    expected = {}
    by_id = {}
    for (eid, vd), (_, amount) in latest.items():
        by_id.setdefault(eid, []).append((vd, amount))
    for eid, items in by_id.items():
        prev = (None, None)
        for vd, amount in sorted(items):
            delta = amount - prev[1] if amount is not None and prev[1] is not None else None
            expected[(eid, vd)] = (amount, prev[0], prev[1], delta)
            prev = (vd, amount)
    got = {(r.exposure_id, r.value_date): (r.amount, r.prev_value_date, r.prev_amount, r.delta)
           for r in x.exposure_date_delta(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        g = got[k]
        assert g[1] == v[1] and all(_close(a, b) for a, b in ((g[0], v[0]), (g[2], v[2]), (g[3], v[3]))), k


def test_limit_tree_rollup(spark, sf_dir, documents):
    limits = _limits(documents)
    expected = {}
    for (vd, lid) in limits:
        seen, node, depth, root = {lid}, lid, 0, None
        while True:
            parent = limits[(vd, node)]["parent"]
            if parent is None or (vd, parent) not in limits:
                root = node
                break
            if parent in seen:
                break
            seen.add(parent)
            node, depth = parent, depth + 1
        expected[(vd, lid)] = (root, depth if root is not None else None)
    desc = {k: 0 for k in limits}
    for (vd, lid) in limits:
        seen, node = set(), lid
        while True:
            parent = limits[(vd, node)]["parent"]
            if parent is None or (vd, parent) not in limits or parent in seen or parent == lid:
                break
            seen.add(parent)
            desc[(vd, parent)] += 1
            node = parent
    got = {(r.value_date, r.limit_id): (r.root_id, r.depth, r.n_descendants)
           for r in x.limit_tree_rollup(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    for k, (root, depth) in expected.items():
        assert got[k][:2] == (root, depth), k
        if root is not None:
            assert got[k][2] == desc[k], k


def test_limit_utilization(spark, sf_dir, documents):
    limits = _limits(documents)
    used = {}
    for e in _exposures(documents):
        if e["amount"] is not None:
            key = (e["vd"], e["party"], e["ccy"])
            used[key] = used.get(key, 0.0) + e["amount"]
    expected = {}
    for (vd, lid), lim in limits.items():
        if lim["cp"] is None:
            continue
        parent = limits.get((vd, lim["parent"])) if lim["parent"] is not None else None
        if parent is not None and parent["cp"] == lim["cp"]:
            continue
        exposure = used.get((vd, lim["cp"], lim["ccy"]), 0.0)
        status = "ok"
        if lim["hard"] is not None and exposure > lim["hard"]:
            status = "breach"
        elif lim["soft"] is not None and exposure > lim["soft"]:
            status = "warning"
        expected[(vd, lid)] = (lim["cp"], exposure, status)
    got = {(r.value_date, r.limit_id): (r.counterparty_id, r.exposure, r.status)
           for r in x.limit_utilization(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    for k, (cp, exposure, status) in expected.items():
        assert got[k][0] == cp and _close(got[k][1], exposure) and got[k][2] == status, k


def _key(name):
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold() if name is not None else None


def test_exposure_party_check(spark, sf_dir, documents):
    master = {r["counterparty_id"]: r["legal_name"]
              for r in pq.read_table(os.path.join(sf_dir, "src_counterparty.parquet")).to_pylist()}
    expected = []
    for e in _exposures(documents):
        if e["party"] is None:
            status = "no_party"
        elif e["party"] not in master:
            status = "unknown_party"
        elif _key(e["name"]) != _key(master[e["party"]]):
            status = "name_mismatch"
        else:
            status = "ok"
        expected.append((e["file"], e["id"], e["party"], status))
    got = [tuple(r) for r in x.exposure_party_check(spark, sf_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_limit_breach_streaks(spark, sf_dir):
    usage = x.limit_utilization(spark, sf_dir)
    rows = sorted((r.limit_id, r.value_date, r.status) for r in usage.collect())
    expected = {}
    run_start, run_len, prev_limit, prev_breach = None, 0, None, False
    for limit_id, vd, status in rows:
        if limit_id != prev_limit:
            prev_breach = False
        if status == "breach":
            if not prev_breach:
                run_start, run_len = vd, 0
            run_len += 1
            expected[(vd, limit_id)] = (run_start, run_len)
        prev_breach, prev_limit = status == "breach", limit_id
    got = {(r.value_date, r.limit_id): (r.streak_start, r.streak_dates)
           for r in x.breach_streaks(usage).collect()}
    assert got == expected


def test_exposure_concentration(spark, sf_dir, documents):
    per = {}
    for e in _exposures(documents):
        if e["party"] is None or e["amount"] is None:
            continue
        key = (e["vd"], e["ccy"])
        per.setdefault(key, {})
        per[key][e["party"]] = per[key].get(e["party"], 0.0) + e["amount"]
    got = {(r.value_date, r.ccy): r for r in x.exposure_concentration(spark, sf_dir).collect()}
    assert set(got) == set(per)
    for key, parties in per.items():
        ranked = sorted(parties.items(), key=lambda kv: (-kv[1], kv[0]))
        total = sum(parties.values())
        top = sum(v for _, v in ranked[:10])
        r = got[key]
        assert r.n_counterparties == len(parties)
        assert _close(r.total_exposure, total) and _close(r.top_exposure, top)
        assert _close(r.top_share, top / total if total else None)
