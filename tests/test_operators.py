"""Operators checked against plain windows, brute force and numpy."""

import itertools
import math
import random

import numpy as np
import pytest
from conftest import assert_same_rows, rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F
from landbook.operators.components import connected_components
from landbook.operators.edits import one_edit_pairs
from landbook.operators.least_squares import repeat_sales_index
from landbook.operators.numbering import number_within
from landbook.operators.pairs import consecutive_pairs


def _skewed_rows(n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "HOT" if rnd.random() < 0.4 else f"G{rnd.randint(0, 40)}"
        rows.append((g, rnd.randint(0, 50), f"id{i:05d}"))
    return rows


def test_number_within_equals_row_number(spark):
    df = spark.createDataFrame(_skewed_rows(), "g string, v int, id string").repartition(7)
    got = number_within(df, ["g"], ["v", "id"], "rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert_same_rows(rows_of(got.select("g", "v", "id", "rn")), rows_of(want.select("g", "v", "id", "rn")))


def test_consecutive_pairs_equal_lag(spark):
    df = spark.createDataFrame(_skewed_rows(seed=2), "g string, v int, id string")
    got = consecutive_pairs(df, ["g"], ["v", "id"], ["id"]).select("g", "prev_id", "id")
    w = Window.partitionBy("g").orderBy("v", "id")
    want = df.select("g", F.lag("id").over(w).alias("prev_id"), "id").where("prev_id is not null")
    assert_same_rows(rows_of(got), rows_of(want))


def test_consecutive_pairs_join_no_rows_back(spark, capsys):
    df = spark.createDataFrame(_skewed_rows(seed=3), "g string, v int, id string")
    got = consecutive_pairs(df.union(df), ["g"], ["v", "id"], [], with_first=True, drop_copies=True)
    want = df.withColumn("prev_id", F.lag("id").over(Window.partitionBy("g").orderBy("v", "id")))
    assert_same_rows(rows_of(got.select("g", "v", "id", "prev_id")), rows_of(want.select("g", "v", "id", "prev_id")))
    consecutive_pairs(df, ["g"], ["v", "id"], []).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan


def test_one_edit_pairs_match_brute_force(spark):
    # made-up names for the test, including a non-ASCII letter and an empty name
    names = ["12", "12A", "1", "2", "", "21", "ROSE", "ROSÉ", "ROS", "RSE", "ROSEE", "O", "AB", "BA", "É"]
    rows = [("S", n) for n in names] + [("T", n) for n in ["12", "13", "14A"]]

    def lev1(a, b):
        if a == b:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        if abs(len(a) - len(b)) != 1:
            return False
        s, t = (a, b) if len(a) < len(b) else (b, a)
        return any(t[:i] + t[i + 1 :] == s for i in range(len(t)))

    want = set()
    for g in {"S", "T"}:
        ns = sorted({n for gg, n in rows if gg == g})
        for a, b in itertools.combinations(ns, 2):
            if lev1(a, b):
                want.add((g, min(a, b), max(a, b)))
    df = spark.createDataFrame(rows, "g string, name string")
    got = {tuple(r) for r in one_edit_pairs(df, ["g"], "name").collect()}
    assert got == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(0, 300), rnd.randint(0, 300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    want = {(n, min(m for m in nodes if find(m) == find(n))) for n in nodes}
    df = spark.createDataFrame(edges, "src int, dst int")
    got = {tuple(r) for r in connected_components(df).collect()}
    assert got == want


def test_repeat_sales_index_matches_lstsq(spark):
    rnd = random.Random(4)
    years = [str(y) for y in range(1995, 2003)]
    truth = {y: 0.05 * i for i, y in enumerate(years)}
    pairs = []
    for _ in range(400):
        a, b = sorted(rnd.sample(years, 2))
        pairs.append(("all", a, b, truth[b] - truth[a] + rnd.gauss(0, 0.05)))
    pairs.append(("all", "2010", "2011", 0.1))  # not linked to the base year
    df = spark.createDataFrame(pairs, "scope string, y1 string, y2 string, log_ratio double")
    got = {r["year"]: (r["index"], r["n_pairs"]) for r in repeat_sales_index(df, "scope", "1995").collect()}
    assert set(got) == set(years)
    idx = {y: i for i, y in enumerate(years[1:])}
    x = np.zeros((400, len(idx)))
    r = np.zeros(400)
    for k, (_, a, b, lr) in enumerate(pairs[:400]):
        if a in idx:
            x[k, idx[a]] -= 1
        x[k, idx[b]] += 1
        r[k] = lr
    beta = np.linalg.lstsq(x, r, rcond=None)[0]
    for y, i in idx.items():
        assert math.isclose(got[y][0], 100 * math.exp(beta[i]), rel_tol=1e-9)
    assert got["1995"][0] == 100.0


def _scanner_line_class(line):
    """Character scanner of the line grammar, independent of the regexes."""
    if line.strip() == "":
        return "blank", None
    s = line.rstrip("\r ")
    fields, i, n = [], 0, len(s)
    while True:
        if i < n and s[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return "bad_quote", None
                if s[j] == '"':
                    if j + 1 < n and s[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(s[j])
                j += 1
            j += 1
            if j < n and s[j] != ",":
                return "bad_quote", None
            fields.append("".join(buf))
            i = j
        else:
            j = s.find(",", i)
            j = n if j < 0 else j
            if '"' in s[i:j]:
                return "bad_quote", None
            fields.append(s[i:j])
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    if len(fields) != 16:
        return "wrong_field_count", None
    if not (fields[1].isascii() and fields[1].isdigit()):
        return "bad_price", None
    return "valid", fields


@pytest.mark.parametrize("hot_share", [0.0, 0.5])
def test_number_within_is_dense_under_skew(spark, hot_share):
    rnd = random.Random(5)
    rows = [("HOT" if rnd.random() < hot_share else f"G{i % 13}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(9)
    got = number_within(df, ["g"], ["v"], "rn")
    bad = got.groupBy("g").agg(F.count("*").alias("n"), F.max("rn").alias("m"), F.countDistinct("rn").alias("d"))
    assert bad.where("n != m or n != d").count() == 0


def test_top_k_within_equals_window(spark):
    from landbook.operators.topk import top_k_within

    rnd = random.Random(6)
    rows = [("HOT" if i % 3 else f"G{i % 7}", f"s{i}", rnd.randint(0, 30)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, s string, n int")
    order = [F.desc("n"), F.col("s")]
    got = top_k_within(df, ["g"], order, 10, ["s"], buckets=16).select("g", "s", "n", "rank")
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 10")
    assert_same_rows(rows_of(got), rows_of(want.select("g", "s", "n", "rank")))


def test_read_lines_numbers_split_files(spark, scratch_dir):
    import os

    from landbook.sources.lines import read_lines

    # made-up file contents for the test: long lines, blank lines, carriage returns
    files = {
        "big.csv": [f"line {i}," + "x" * (i % 50) + ("\r" if i % 7 == 0 else "") for i in range(3000)] + [""],
        "small.csv": ["a", "", "  ", "b\r"],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.option("lineSep", "\n").text(scratch_dir).rdd.getNumPartitions() > 2
        df = read_lines(spark, scratch_dir)
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
    assert got == want
