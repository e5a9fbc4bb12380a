"""Jobs without a SQL statement of their result, checked by brute force."""

import math
import os
import shutil
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import check_against_sql, duck, odd_dir, sf_dir
from model_baselines import TYPE_BASELINE

from landbook.plans import addresses, market, models, prices, store_checks

FOLDERS = [sf_dir("sf0.001"), odd_dir()]
IDS = ["sf0.001", "odd"]


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _clean(v):
    return (v or "").replace(",", "")


def _key(r):
    return (_clean(r["paon"]), _clean(r["saon"]), _clean(r["street"]), _clean(r["locality"]),
            (r["postcode"] or "").split(" ")[0])


def _distinct(rows):
    seen, out = set(), []
    for r in rows:
        t = tuple(r.values())
        if t not in seen:
            seen.add(t)
            out.append(r)
    return out


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_address_components_match_union_find(spark, folder):
    rows = _rows(folder, "price_paid")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(set)
    for r in rows:
        if r["postcode"]:
            groups[(_clean(r["paon"]), _clean(r["saon"]), r["postcode"])].add(_key(r))
    for keys in groups.values():
        keys = sorted(keys)
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for k in parent:
        members[find(k)].append(k)
    want = set()
    for ks in members.values():
        if len(ks) >= 2:
            for k in ks:
                want.add((*k, "|".join(min(ks)), len(ks)))
    got = {tuple(r) for r in addresses.address_components_job(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_near_duplicate_addresses_match_brute_force(spark, folder):
    rows = _rows(folder, "price_paid")
    tids = defaultdict(set)
    for r in rows:
        k = _key(r)
        if len(k[4]) >= 2:
            tids[k].add(r["transaction_id"])

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    by_group = defaultdict(list)
    for k in tids:
        by_group[(k[4], k[2], k[1], k[3])].append(k[0])
    want = set()
    for g, paons in by_group.items():
        paons = sorted(set(paons))
        for i, a in enumerate(paons):
            for b in paons[i + 1 :]:
                if abs(len(a) - len(b)) <= 1 and lev(a, b) == 1:
                    ka = (a, g[2], g[1], g[3], g[0])
                    kb = (b, g[2], g[1], g[3], g[0])
                    want.add((*g, a, b, len(tids[ka]), len(tids[kb])))
    got = {tuple(r) for r in addresses.near_duplicate_addresses_job(spark, folder).collect()}
    assert got == want


def _index_pairs(rows, by_district):
    sales = [r for r in _distinct(rows) if r["ppd_category_type"] == "A" and r["price"] >= 10000]
    by_key = defaultdict(list)
    for r in sales:
        k = _key(r)
        if len(k[4]) >= 2:
            by_key[k].append(r)
    pairs = []
    for rs in by_key.values():
        rs.sort(key=lambda r: (r["date_of_transfer"], r["transaction_id"]))
        for a, b in zip(rs, rs[1:]):
            ya, yb = a["date_of_transfer"][:4], b["date_of_transfer"][:4]
            if ya != yb:
                pairs.append((b["district"] if by_district else "all", ya, yb, math.log(b["price"] / a["price"])))
    return pairs


def _solve(pairs, base):
    years = sorted({p[1] for p in pairs} | {p[2] for p in pairs})
    adj = defaultdict(set)
    for _, a, b, _ in pairs:
        adj[a].add(b)
        adj[b].add(a)
    if base not in years:
        return {}
    comp, stack = {base}, [base]
    while stack:
        for n in adj[stack.pop()]:
            if n not in comp:
                comp.add(n)
                stack.append(n)
    free = sorted(comp - {base})
    idx = {y: i for i, y in enumerate(free)}
    use = [p for p in pairs if p[1] in comp]
    x = np.zeros((len(use), len(free)))
    r = np.zeros(len(use))
    for k, (_, a, b, lr) in enumerate(use):
        if a in idx:
            x[k, idx[a]] -= 1
        if b in idx:
            x[k, idx[b]] += 1
        r[k] = lr
    beta = np.linalg.lstsq(x, r, rcond=None)[0] if free else []
    touch = Counter()
    for _, a, b, _ in use:
        touch[a] += 1
        touch[b] += 1
    out = {base: (100.0, touch[base])}
    for y, i in idx.items():
        out[y] = (100 * math.exp(beta[i]), touch[y])
    return out


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_repeat_sales_indices_match_lstsq(spark, folder):
    rows = _rows(folder, "price_paid")
    want = _solve(_index_pairs(rows, False), "1995")
    got = {r["year"]: (r["index"], r["n_pairs"]) for r in market.repeat_sales_index_job(spark, folder).collect()}
    assert set(got) == set(want)
    for y in want:
        assert math.isclose(got[y][0], want[y][0], rel_tol=1e-6) and got[y][1] == want[y][1]
    pairs = _index_pairs(rows, True)
    got_d = {(r[0], r[1]): (r[2], r[3]) for r in market.district_repeat_sales_index_job(spark, folder).collect()}
    n = 0
    for d in {p[0] for p in pairs}:
        dp = [p for p in pairs if p[0] == d]
        for y, (v, c) in _solve(dp, min(min(p[1] for p in dp), min(p[2] for p in dp))).items():
            assert math.isclose(got_d[(d, y)][0], v, rel_tol=1e-6) and got_d[(d, y)][1] == c
            n += 1
    assert n == len(got_d)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_approximate_jobs_within_their_bounds(spark, folder):
    rows = _distinct(_rows(folder, "price_paid"))
    a_rows = [r for r in rows if r["ppd_category_type"] == "A"]
    groups = defaultdict(list)
    for r in a_rows:
        groups[(r["district"], r["date_of_transfer"][:4])].append(r["price"])
    got = {(r["district"], r["year"]): r for r in prices.approx_price_quantiles_job(spark, folder).collect()}
    assert set(got) == set(groups)
    for g, ps in groups.items():
        ps.sort()
        n = len(ps)
        assert got[g]["n_sales"] == n
        for q, c in [(0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, p in enumerate(ps) if p == got[g][c]]
            assert positions and min(abs(p - target) for p in positions) <= tol
    om = defaultdict(list)
    for r in a_rows:
        om[((r["postcode"] or "").split(" ")[0], r["date_of_transfer"][:7])].append(r["price"])
    got = {(r[0], r[1]): (r[2], r[3]) for r in prices.approx_median_by_outcode_month_job(spark, folder).collect()}
    assert set(got) == set(om)
    for g, ps in om.items():
        ps.sort()
        target = math.ceil(0.5 * len(ps))
        positions = [i + 1 for i, p in enumerate(ps) if p == got[g][1]]
        assert got[g][0] == len(ps) and min(abs(p - target) for p in positions) <= max(1, 0.01 * len(ps))
    keys = defaultdict(set)
    for r in _rows(folder, "price_paid"):
        k = _key(r)
        keys[k[4]].add(k)
    got = {r[0]: r[1] for r in prices.approx_distinct_properties_job(spark, folder).collect()}
    assert set(got) == set(keys)
    for oc, ks in keys.items():
        exact = len(ks)
        assert got[oc] == exact if exact < 100 else abs(got[oc] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_approx_top_streets_within_bounds(spark, folder):
    rows = _distinct(_rows(folder, "price_paid"))
    counts = defaultdict(Counter)
    for r in rows:
        st = _clean(r["street"])
        if st:
            counts[r["district"]][(st, (r["postcode"] or "").split(" ")[0])] += 1
    got = defaultdict(dict)
    for r in prices.approx_top_streets_job(spark, folder).collect():
        got[r["district"]][(r["street"], r["outcode"])] = r["n_sales_est"]
    for d, c in counts.items():
        total = sum(c.values())
        tenth = sorted(c.values(), reverse=True)[:10][-1]
        assert len(got[d]) <= 10
        for s, est in got[d].items():
            assert abs(est - c[s]) <= 0.01 * total and c[s] >= tenth - 0.02 * total
        for s, n in c.items():
            if n > tenth + 0.02 * total:
                assert s in got[d]


def test_stratified_sample_is_bounded_and_repeatable(spark):
    folder = sf_dir("sf0.01")
    rows = _distinct(_rows(folder, "price_paid"))
    n_by = Counter(r["district"] for r in rows)
    a = prices.stratified_sample_by_district_job(spark, folder)
    got = [tuple(r) for r in a.collect()]
    assert len(got) == len(set(got))
    k_by = Counter(r[12] for r in got)
    for d, n in n_by.items():
        assert abs(k_by[d] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    again = [tuple(r) for r in prices.stratified_sample_by_district_job(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(again, key=repr)


@pytest.mark.parametrize("folder", FOLDERS, ids=IDS)
def test_store_integrity_check_rules(spark, folder):
    rows = _rows(folder, "property_store")
    copies = Counter(tuple(r.values()) for r in rows)
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["PropertyID"]].append(r)

    def skey(r):
        return (r["PAON"] or "", r["SAON"] or "", r["Street"] or "", r["Locality"] or "",
                (r["Postcode"] or "").split(" ")[0])

    ids_of_key = defaultdict(set)
    for r in rows:
        ids_of_key[skey(r)].add(r["PropertyID"])
    import re

    want = set()
    for pid, rs in by_id.items():
        issues = []
        if any(copies[tuple(r.values())] > 1 for r in rs):
            issues.append("repeated_row")
        if len({skey(r) for r in rs}) > 1:
            issues.append("id_on_several_keys")
        if any(len(ids_of_key[skey(r)]) > 1 for r in rs):
            issues.append("key_with_several_ids")
        head = pid.rsplit("-", 1)[0] if "-" in pid else None
        if any(head != (r["Postcode"] or "").split(" ")[0] for r in rs):
            issues.append("id_outcode_mismatch")
        if not re.fullmatch(r".*-[0-9]{4,}", pid, flags=re.S):
            issues.append("malformed_id")
        for i in issues:
            want.add((pid, i, len(rs)))
    got = {tuple(r) for r in store_checks.store_integrity_check_job(spark, folder).collect()}
    assert got == want


@pytest.fixture(scope="module")
def split_feed():
    """A table folder whose monthly feed is cut into one file per batch month."""
    src = sf_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ["property_store", "transaction_store", "id_counters", "price_paid"]:
        shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    table = pq.read_table(f"{src}/pp_monthly.parquet").sort_by("received_at")
    months = sorted(set(table.column("batch_month").to_pylist()))
    import pyarrow.compute as pc

    for i, m in enumerate(months):
        part = table.filter(pc.equal(table.column("batch_month"), m))
        pq.write_table(part, f"{folder}/pp_monthly-{i:02d}.parquet")
        os.utime(f"{folder}/pp_monthly-{i:02d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_models_return_one_prediction_per_sale(spark):
    folder = odd_dir()
    monthly = _rows(folder, "pp_monthly")
    added = {r["transaction_id"] for r in monthly if r["record_status"] == "A"}
    preds = models.price_model_hedonic_job(spark, folder).collect()
    assert {r[0] for r in preds} == added and len(preds) == len(added)
    assert all(r[1] > 0 for r in preds)
    types = models.property_type_from_address_job(spark, folder).collect()
    assert {r[0] for r in types} == {r["transaction_id"] for r in monthly}
    assert {r[1] for r in types} <= set("DSTFO")


def test_addresses_are_learned_from_once(spark):
    """Made-up sales: one comes twice, and one address is sold as two types."""
    rows = [("a", "1", "SW1 1AA", "2001", "F"), ("b", "1", "SW1 1AB", "2003", "F"), ("b", "1", "SW1 1AB", "2003", "F"),
            ("c", "1", "SW1 1AA", "2002", "T"), ("d", "2", "SW1 1AA", "2002", "T")]
    sales = spark.createDataFrame(rows, "transaction_id string, paon string, postcode string, date_of_transfer string, property_type string")
    found = models.typed_addresses(sales.selectExpr("*", "'' AS saon", "'HIGH ST' AS street", "'' AS locality")).collect()
    assert sorted((r["paon"], r["property_type"], r["n_sales"], r["latest"]["t"]) for r in found) == [
        ("1", "F", 2, "b"), ("1", "T", 1, "c"), ("2", "T", 1, "d")]


def test_predicted_types_beat_the_commonest_of_the_place(spark):
    found = dict(map(tuple, models.property_type_from_address_job(spark, sf_dir("sf0.001")).collect()))
    _, rows = duck(sf_dir("sf0.001"), TYPE_BASELINE)
    assert len(found) == len(rows)
    assert sum(found[t] == own for t, own, _ in rows) >= sum(own == plain for _, own, plain in rows)


def test_anomaly_scores_equal_exact_medians(spark):
    """In groups as small as these the quantile sketches are exact."""
    key = "paon, saon, street, locality, outcode"
    sql = f"""
    WITH s AS (
      SELECT DISTINCT transaction_id, district, property_type, price, date_of_transfer AS d, left(date_of_transfer, 4) AS y,
             ln(greatest(price, 1)) AS lp, split_part(coalesce(postcode, ''), ' ', 1) AS outcode,
             {", ".join(f"replace(coalesce({c}, ''), ',', '') AS {c}" for c in ("paon", "saon", "street", "locality"))}
      FROM price_paid
    ), p AS (SELECT *, lp - lag(lp) OVER w AS change, lag(y) OVER w AS py FROM s WINDOW w AS (PARTITION BY {key} ORDER BY d, transaction_id)),
    a AS (SELECT *, lp - quantile_disc(lp, 0.5) OVER (PARTITION BY outcode, property_type, y) AS dev,
                 change - quantile_disc(change, 0.5) OVER (PARTITION BY district, py, y) AS resid FROM p),
    z AS (SELECT *, dev / (quantile_disc(abs(dev), 0.5) OVER (PARTITION BY outcode, property_type, y) * 1.4826 + 0.05) AS local_z,
                 resid / (quantile_disc(abs(resid), 0.5) OVER (PARTITION BY district) * 1.4826 + 0.05) AS repeat_z FROM a)
    SELECT transaction_id, district, outcode, property_type, price, local_z, repeat_z,
           greatest(abs(local_z), coalesce(abs(repeat_z), 0)) AS score FROM z"""
    check_against_sql(models.sale_anomaly_scores_job(spark, sf_dir("sf0.001")), sf_dir("sf0.001"), sql)
