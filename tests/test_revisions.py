"""Followed medians equal those computed anew, in a month with many sales and in one that empties."""

import random
from collections import Counter
from statistics import median

from conftest import sf_dir
from pyspark.sql import functions as F

from landbook import schema as S
from landbook.plans.revisions import price_revisions, price_statistics_revisions_job


def _records(spark, rows):
    table = spark.createDataFrame(rows, "transaction_id string, batch_month string, price long, date_of_transfer string, record_status string")
    fixed = {"district": F.lit("D"), "ppd_category_type": F.lit("A"), "received_at": F.lit(None).cast("timestamp_ntz")}
    return table.withColumns(fixed | {c: F.lit(None).cast("string") for c in S.RECORD_FIELDS if c not in table.columns and c not in fixed})


def test_followed_medians(spark):
    rng, rows, states = random.Random(6), [], {}
    prices = [None, *range(100, 160), 900]
    for i in range(2000):  # made-up sales: one busy month, one with a few
        rows.append((f"t{i}", "", rng.choice(prices), "2020-01" if i % 300 else "2020-02", "A"))
    for release in ("2023-01", "2023-02", "2023-03"):
        for i in rng.sample(range(2000), 40) + [n for n in range(0, 2000, 300) if release == "2023-02"]:
            gone = "D" if i % 300 == 0 or rng.random() < 0.3 else "C"
            rows.append((f"t{i}", release, rng.choice([1, 5000, *prices]), "2020-01" if i % 300 else "2020-02", gone))
        rows += [(f"{release}-{i}", release, rng.choice([1, 2, 130]), rng.choice(["2020-01", "2020-03"]), "A") for i in range(30)]
    rows = list({r[:2]: r for r in rows}.values())
    expected, known = [], {}
    for release in ("", "2023-01", "2023-02", "2023-03"):
        known |= {r[0]: r for r in rows if r[1] == release}
        months = {}
        for _, _, price, month, status in known.values():
            if status != "D":
                months.setdefault(month, []).append(price)
        now = {m: (len(p), median([x for x in p if x is not None] or [None])) if any(x is not None for x in p) else (len(p), None) for m, p in months.items()}
        if release:
            for m in now.keys() | states.keys():
                (a, x), (b, y) = states.get(m, (0, None)), now.get(m, (0, None))
                if (a, x) != (b, y):
                    expected.append((release, "D", m, a, b, x, y))
        states = now
    found = price_revisions(_records(spark, rows)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(tuple(float(v) if i > 4 and v is not None else v for i, v in enumerate(e))) for e in expected)
    assert Counter(r["sale_month"] for r in found)["2020-02"] >= 1 and 0 in {r["n_after"] for r in found}


def test_many_sales_of_one_price_leave(spark):
    """Made-up sales: a release withdraws a quarter of those that share the lower of two prices."""
    rows = [(f"t{i}", "", 100 if i < 400 else 200, "2020-01", "A") for i in range(1000)]
    rows += [(f"t{i}", "2023-01", 100, "2020-01", "D") for i in range(110)]
    found = price_revisions(_records(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("2023-01", "D", "2020-01", 1000, 890, 200.0, 200.0)]


def test_history_is_read_without_addresses(spark, capsys):
    """Only what the figures need is read of the history, so nothing else can be shuffled."""
    price_statistics_revisions_job(spark, sf_dir()).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line and "price_paid" in line]
    assert scans and not any("street#" in line for line in scans)
