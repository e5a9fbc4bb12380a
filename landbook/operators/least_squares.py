"""Repeat-sales index by least squares, solved from aggregated normal equations.

A pair of sales of one property in years s < t says ln(p_t / p_s) is about
b_t - b_s.  Minimising the squared error over all pairs gives normal
equations whose matrix and right-hand side are sums over pairs grouped by
(s, t).  Spark computes those sums with a grouped aggregate, so the data
shrinks to at most years x years rows per scope; each scope's small system
is then solved in a grouped pandas function (numpy), one task per scope.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_SCHEMA = "scope string, year string, index double, n_pairs long"


def pair_moments(pairs: DataFrame, scope_col: str) -> DataFrame:
    """Per (scope, earlier year, later year): pair count and sum of log ratios."""
    return pairs.groupBy(scope_col, "y1", "y2").agg(
        F.count(F.lit(1)).alias("n"), F.sum("log_ratio").alias("s")
    ).withColumnRenamed(scope_col, "scope")


def _solve_scope(pdf: pd.DataFrame, base: str | None) -> pd.DataFrame:
    scope = pdf["scope"].iloc[0]
    years = sorted(set(pdf["y1"]) | set(pdf["y2"]))
    root = base if base is not None else min(pdf["y1"].min(), pdf["y2"].min())
    if root not in years:
        return pd.DataFrame(columns=["scope", "year", "index", "n_pairs"])
    # years connected to the base year through pairs
    adj: dict[str, set[str]] = {y: set() for y in years}
    for y1, y2 in zip(pdf["y1"], pdf["y2"]):
        adj[y1].add(y2)
        adj[y2].add(y1)
    seen, stack = {root}, [root]
    while stack:
        for nxt in adj[stack.pop()]:
            if nxt not in seen:
                seen.add(nxt)
                stack.append(nxt)
    comp = sorted(seen)
    pos = {y: i for i, y in enumerate(comp)}
    k = len(comp)
    a = np.zeros((k, k))
    rhs = np.zeros(k)
    touches = dict.fromkeys(comp, 0)
    for y1, y2, n, s in zip(pdf["y1"], pdf["y2"], pdf["n"], pdf["s"]):
        if y1 not in pos:
            continue
        i, j = pos[y1], pos[y2]
        a[i, i] += n
        a[j, j] += n
        a[i, j] -= n
        a[j, i] -= n
        rhs[j] += s
        rhs[i] -= s
        touches[y1] += n
        touches[y2] += n
    free = [pos[y] for y in comp if y != root]
    b = np.zeros(k)
    if free:
        b[free] = np.linalg.solve(a[np.ix_(free, free)], rhs[free])
    return pd.DataFrame(
        {
            "scope": scope,
            "year": comp,
            "index": 100.0 * np.exp(b),
            "n_pairs": [int(touches[y]) for y in comp],
        }
    )


def repeat_sales_index(pairs: DataFrame, scope_col: str, base_year: str | None = None) -> DataFrame:
    """Index per scope and year from pairs (scope, y1, y2, log_ratio).

    ``base_year`` fixes b = 0 in that year; without it each scope's earliest
    pair year is the base.  Only years linked to the base through pairs get
    a row.
    """
    moments = pair_moments(pairs, scope_col)
    return moments.groupBy("scope").applyInPandas(lambda pdf: _solve_scope(pdf, base_year), INDEX_SCHEMA)
