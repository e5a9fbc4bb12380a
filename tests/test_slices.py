"""Work in slices: groups that span slices give the same results as whole groups."""

import random

import pytest
from pyspark.sql import functions as F

from landbook import schema as S
from landbook.operators.numbering import number_within
from landbook.operators.slices import SLICE, in_slices
from landbook.plans.comparables import comparable_sales


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Keep small slices apart, which adaptive execution would put together."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    assert in_slices(spark.range(5000), [], ["id"]).select(SLICE).distinct().count() == 8
    yield
    spark.conf.unset(name)


def test_a_group_over_many_slices_is_numbered_through(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4000, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 7)).alias("g"), F.xxhash64("id").alias("v"))
    numbered = number_within(rows, ["g"], ["v"]).collect()
    by_group = {}
    for r in sorted(numbered, key=lambda r: (r["g"], r["v"])):
        by_group.setdefault(r["g"], []).append(r["rn"])
    assert len(by_group) == 8 and all(n == list(range(1, len(n) + 1)) for n in by_group.values())


def test_comparables_in_a_hot_group(spark):
    """One outward code has nearly all sales, and one address many of them; all rows are made up here."""
    rng = random.Random(4)
    sales = []
    for i in range(3000):
        day = f"20{rng.randint(10, 22)}-{rng.randint(1, 12):02d}-01 00:00"
        code = "QB1 1AA" if i % 50 else rng.choice(["QC2 1AA", "", None, "Q"])
        house = "HOT" if rng.random() < 0.6 or "2015" < day < "2017" else str(rng.randint(1, 40))
        sales.append((f"t{i:04d}", i, day, code, "F", "L", house, rng.choice("AAB"), "new" if i % 9 == 0 else ""))
    names = ["transaction_id", "price", "date_of_transfer", "postcode", "property_type", "duration", "paon", "ppd_category_type", "batch_month"]
    table = spark.createDataFrame(sales, ", ".join(f"{c} {'long' if c == 'price' else 'string'}" for c in names))
    table = table.withColumns({c: F.lit(None).cast("string") for c in S.RECORD_FIELDS if c not in names})
    expected = []
    for s in sales:
        near = [c for c in sales if c[3] == s[3] and c[6] != s[6] and c[7] == "A" and c[2] < s[2]]
        if s[8] and len((s[3] or "").split(" ")[0]) >= 2:
            near = sorted(near, key=lambda c: (c[2], c[0]))[-5:][::-1]
            expected += [(s[0], rank, c[0], c[1], c[2]) for rank, c in enumerate(near, 1)]
    found = comparable_sales(table, "batch_month != ''").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert comparable_sales(table.limit(0), "true").count() == 0
