"""Whitened components equal those of a plain eigendecomposition of all vectors."""

import numpy as np
import pytest
from conftest import odd_dir, sf_dir

from landbook.llm import whitening


def expected(vectors, shift, components=16):
    """Result of each row of ``vectors`` (integers), by numpy over the distinct ones."""
    fit = np.unique(vectors, axis=0)
    n, centre = len(fit), fit.sum(0) / len(fit)
    values, axes = np.linalg.eigh((fit - centre).T @ (fit - centre) / n)
    top = np.argsort(-values)[:components]
    deviation = [int(sum((n * int(c) - int(s)) ** 2 for c, s in zip(x, fit.sum(0)))) for x in vectors]
    return n, deviation, (vectors - centre) @ axes[:, top] / np.sqrt(values[top]), values[top] / values.sum()


@pytest.mark.parametrize("folder", [sf_dir("sf0.01"), odd_dir()])
def test_equals_plain_eigendecomposition(spark, folder):
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    rows = [r for r in table.collect() if r["embedding"] is not None]
    whole = np.floor(64 * np.array([r["embedding"] for r in rows], float)).astype(np.int64) + 1_000_000
    n, deviation, whitened, explained = expected(whole, 1_000_000)
    found = {}
    for r in whitening.whitened_embeddings_job(spark, folder).collect():
        assert r["n"] == n and r["identity_error"] < 1e-6
        found.setdefault(r["vec_id"], {})[r["component"]] = r
    assert len(found) == len({r["vec_id"] for r in rows})
    ours = np.array([[found[r["vec_id"]][c + 1]["whitened"] for c in range(16)] for r in rows])
    signs = np.sign((ours * whitened).sum(0))
    np.testing.assert_allclose(ours * signs, whitened, atol=1e-6)
    assert [found[r["vec_id"]][1]["deviation"] for r in rows] == deviation
    one = found[rows[0]["vec_id"]]
    np.testing.assert_allclose([one[c + 1]["explained"] for c in range(16)], explained, rtol=1e-8)


def test_unusual_rows(spark):
    nan, rng = float("nan"), np.random.default_rng(3)
    good = [(i, rng.normal(size=3).tolist()) for i in range(20)]
    bad = [(30, None), (31, []), (32, [1.0, None, 2.0]), (33, [nan, 1.0, 1.0]), (34, [float("inf"), 0.0, 0.0]), (35, [1.0])]
    table = spark.createDataFrame([*good, good[0], *bad], "vec_id long, embedding array<double>")
    table = table.withColumns({"x": table.vec_id, "n": table.vec_id, "component": table.vec_id})
    rows = whitening.whiten(table, scale=1024).collect()
    assert sorted(r["vec_id"] for r in rows) == sorted([*range(20), 0] * 3)
    assert {r["n"] for r in rows} == {20}
    huge = table.where("vec_id < 4").selectExpr("vec_id", "transform(embedding, c -> c * 1e30) AS embedding")
    assert all(r["deviation"] is None for r in whitening.whiten(huge).collect())
    assert whitening.whiten(table.where("vec_id = 0")).count() == 0  # one distinct vector has no variance
    assert whitening.whiten(table.limit(0)).columns == whitening.whiten(table).columns


def test_rank_one_updates(spark):
    rng = np.random.default_rng(5)
    cases = [rng.normal(size=(50, 6)) * [0, 1, 1, 2, 9, 1e-7], np.repeat(np.eye(4), 5, 0), np.zeros((3, 2))]
    for vectors in cases:
        whole, halves = whitening.Spectrum(vectors.shape[1]), [whitening.Spectrum(vectors.shape[1]) for _ in "ab"]
        for i, x in enumerate(vectors):
            whole.add(x)
            halves[i % 2].add(x)
        halves[0].merge(halves[1])
        centred = vectors - vectors.mean(0)
        for s in (whole, halves[0]):
            assert s.n == len(vectors)
            np.testing.assert_allclose(s.vectors * s.values @ s.vectors.T, centred.T @ centred, atol=1e-6)
            np.testing.assert_allclose(s.vectors.T @ s.vectors, np.eye(len(s.values)), atol=1e-9)
