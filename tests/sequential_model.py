"""A plain-Python, batch-by-batch model of the property loads.

It follows the load rules literally, one batch after the other with a dict
of known keys and a dict of counters, so it can check the one-pass Spark
engine on small tables.
"""

from __future__ import annotations

from collections import defaultdict


def clean(v):
    return (v or "").replace(",", "")


def outcode(pc):
    return (pc or "").split(" ")[0]


def sale_key(r):
    return (clean(r["paon"]), clean(r["saon"]), clean(r["street"]), clean(r["locality"]), outcode(r["postcode"]))


def stored_key(r):
    return (r["PAON"] or "", r["SAON"] or "", r["Street"] or "", r["Locality"] or "", outcode(r["Postcode"]))


def id_num(pid):
    return int(pid.rsplit("-", 1)[1])


def better(a, b):
    """The ID with the higher number, ties to greater text; None loses."""
    if a is None:
        return b
    if b is None:
        return a
    return a if (id_num(a), a) > (id_num(b), b) else b


def fmt(code, n):
    return f"{code}-{n:04d}"


def run_loads(batches, stored_rows, counters, lookup="key", keep_missing=False):
    """batches: list of (batch_id, rows); returns (transactions, properties, counters).

    transactions: list of (batch_id, PropertyID, transaction row)
    properties: list of (PropertyID, key, latest row) created here
    """
    counters = dict(counters)
    stored = list(stored_rows)
    created = {}
    tx_out, props_out = [], []
    for batch_id, rows in batches:
        kept = [r for r in rows if keep_missing or len(outcode(r["postcode"])) >= 2]
        if lookup == "postcode":
            pcs = {r["postcode"] for r in kept if r["postcode"]}
            cands = [s for s in stored if s["Postcode"] in pcs]
        else:
            cands = stored
        best = {}
        for s in cands:
            k = stored_key(s)
            best[k] = better(best.get(k), s["PropertyID"])
        by_key = defaultdict(list)
        for r in kept:
            by_key[sale_key(r)].append(r)
        ids = {}
        fresh = []
        for k, rs in by_key.items():
            got = better(best.get(k), created.get(k))
            if got is None:
                fresh.append((k, min(r["date_of_transfer"] for r in rs)))
            ids[k] = got
        by_code = defaultdict(list)
        for k, first in fresh:
            by_code[k[4]].append((first, k[0], k[1], k[2], k[3], k))
        for code, items in by_code.items():
            n = counters.get(code, 0)
            for item in sorted(items):
                n += 1
                pid = fmt(code, n)
                k = item[-1]
                ids[k] = pid
                created[k] = pid
                latest = max(by_key[k], key=lambda r: (r["date_of_transfer"], r["transaction_id"]))
                props_out.append((pid, k, latest))
            counters[code] = n
        for k, rs in by_key.items():
            for r in rs:
                tx_out.append((batch_id, ids[k], r))
    return tx_out, props_out, counters
