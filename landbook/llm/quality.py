"""Grade documents with an ordinal regression on human ratings.

Ratings have an order: toxic (0), poor (1), good (2).  One weight per hashed
text feature gives a document a single score, and ordered thresholds cut the
scores into grades (a cumulative link model): P(grade <= k) = s(t_k - score)
with the logistic function s.  Out of it come the expected grade and the
probability of the best grade, by which documents are selected.

The features are the distinct words of a text and a few coarse measures of its
style.  The model is fitted to a bounded sample of rated documents, with
sparse weights; all documents are then graded.

Defined results for unusual rows: a null or wordless text has only style
features and is graded like any other; ratings with a null value or without a
document are not used; a document rated several times counts as often;
without any ratings every document gets the middle grade.  Existing columns
with a result's name are replaced.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landbook.llm.tables import id_bucket, read_table

BITS = 18
GRADES = 3
#: Punctuation cut from both ends of a word.
EDGES = b".,;:!?()[]\"'#$%&*|-"
_GRADE = pa.struct([("expected_grade", pa.float64()), ("p_toxic", pa.float64()), ("p_good", pa.float64())])


def features(text: str | None) -> np.ndarray:
    """Buckets of the distinct words and style measures of ``text``."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.lower().split()
    distinct = set(words)
    bare = {w.strip(EDGES) for w in distinct}
    n = max(len(words), 1)
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    symbols = len(raw) - len(raw.translate(None, EDGES))
    style = [
        b"size %d" % int(np.log2(n)),
        b"distinct %d at %d" % (10 * len(distinct) // n, int(np.log2(n)) // 2),
        b"capitals %d" % min(int(4 * capitals / n), 12),
        b"symbols %d" % min(int(4 * symbols / n), 12),
    ]
    hashed = np.fromiter((zlib.crc32(w) for w in [*bare, *style]), np.uint32, len(bare) + len(style))
    return np.unique(hashed >> np.uint32(32 - BITS)).astype(np.int32)


@dataclass
class OrdinalModel:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS))
    thresholds: np.ndarray = field(default_factory=lambda: np.array([-1.0, 1.0]))

    def probabilities(self, at: np.ndarray) -> np.ndarray:
        """The probability of each grade."""
        below = logistic(self.thresholds - self.weights[at].sum())
        return np.diff(below, prepend=0.0, append=1.0)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[int, np.ndarray]], epochs: int = 4, rate: float = 1.0, l1: float = 3.0) -> OrdinalModel:
    """Fit weights and thresholds to (grade, buckets) rows, one document at a time."""
    model = OrdinalModel()
    z, g = np.zeros(1 << BITS), np.zeros(1 << BITS)
    t = model.thresholds
    order = np.random.default_rng(7)
    for epoch in range(epochs):
        for i in order.permutation(len(rows)):
            grade, at = rows[i]
            za, ga = z[at], g[at]
            w = np.where(np.abs(za) <= l1, 0, (np.sign(za) * l1 - za) / ((1 + np.sqrt(ga)) / rate))
            below = logistic(t - w.sum())
            upper, lower = (below[grade] if grade < GRADES - 1 else 1.0), (below[grade - 1] if grade else 0.0)
            slope = 1 - upper - lower  # of the loss, by the score
            z[at] += slope - (np.sqrt(ga + slope**2) - np.sqrt(ga)) / rate * w
            g[at] += slope**2
            step = 0.05 / (1 + epoch) / max(upper - lower, 1e-3)
            if grade < GRADES - 1:
                t[grade] += step * upper * (1 - upper)
            if grade:
                t[grade - 1] -= step * lower * (1 - lower)
            t[1] = max(t[1], t[0] + 0.1)
    model.weights = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(g)) / rate))
    return model


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t) for t in texts.to_pylist()], pa.list_(pa.int32()))


def train(docs: DataFrame, ratings: DataFrame, most: int = 20_000) -> OrdinalModel:
    """Fit to at most ``most`` rated documents, picked by a hash of their id.

    ``ratings`` has doc_id, quality (0 or 1) and toxic (0 or 1).
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    picked = (
        ratings.select("doc_id", grade.alias("_grade"))
        .where(F.col("_grade").isNotNull() & F.col("toxic").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_grade")
        .limit(most)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = sample.select("doc_id", "_grade", _features("text").alias("at")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["_grade"], r["at"]))
    return fit([(r["_grade"], np.array(r["at"])) for r in rows])


def _grader(shared: Broadcast):
    @F.arrow_udf("struct<expected_grade:double,p_toxic:double,p_good:double>")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = OrdinalModel(**shared.value)
        for texts in batches:
            p = np.array([model.probabilities(features(t.as_py())) for t in texts]).reshape(-1, GRADES)
            yield pa.StructArray.from_arrays(
                [pa.array(p @ np.arange(GRADES)), pa.array(p[:, 0]), pa.array(p[:, -1])], fields=list(_GRADE)
            )

    return grade


def grade_documents(docs: DataFrame, model: OrdinalModel, at_least: float = 0.5) -> DataFrame:
    """``docs`` with expected_grade, p_toxic, p_good and kept.

    A document is kept if its best grade has a probability of ``at_least``.
    """
    grade = _grader(docs.sparkSession.sparkContext.broadcast(vars(model)))
    graded = docs.withColumn("_grade", grade("text"))
    for name in ("expected_grade", "p_toxic", "p_good"):
        graded = graded.withColumn(name, F.col(f"_grade.{name}"))
    return graded.withColumn("kept", F.col("p_good") >= at_least).drop("_grade")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of all documents, learned from the ratings of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 5) == 2, F.lit(False))
    model = train(docs.where(~held_out), read_table(spark, folder, "labels"))
    return grade_documents(docs.withColumn("held_out", held_out), model).drop("text")
