"""Identify the language of documents.

The features are character n-grams of one to three letters, hashed to a fixed
number of buckets and weighted by TF-IDF; document frequencies are counted
over all documents that may be learned from.  A sparse multinomial logistic
regression is fitted to a bounded sample of labelled documents with the
follow-the-regularised-leader update and elastic-net penalties.  A temperature
fitted on a part of the sample that the regression has not seen turns its
scores into calibrated probabilities.

Defined results for unusual rows: a text that is null or has no letters is
``und`` with score 0, and so is every text if nothing was labelled; rows with
a null language only add to document frequencies; repeated rows each get the
same result; the temperature stays 1 if no language has five labelled texts.
Existing columns with a result's name are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landbook.llm.tables import id_bucket, read_table

BITS = 14
BUCKETS = 1 << BITS
#: Characters counted at a time, so that a very long text needs little memory.
PIECE = 1 << 18
#: ASCII characters as n-grams see them: letters stay, all others are spaces.
ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)

_COUNTS = pa.struct([("bucket", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))])
_LANGUAGE = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams start in ``text``."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), PIECE):
        piece = " " + text[start : start + PIECE + 2].lower() + " "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(codes < 128, ASCII[np.minimum(codes, 127)], codes)
        grams = codes
        for _ in range(3):
            mixed = grams * np.uint32(2654435769)
            counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) >> np.uint32(32 - BITS), minlength=BUCKETS)
            codes = codes[1:]
            grams = grams[:-1] * np.uint32(69069) + codes
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = (1 + np.log(counts)) * self.idf[at]
        return at, values / max(np.sqrt((values**2).sum()), 1e-9)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(counts)
        at, values = self.features(at, counts[at])
        return softmax((values @ self.weights[at] + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(
    rows: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray, epochs: int = 8, rate: float = 1.0, l1: float = 0.02, l2: float = 0.01
) -> LanguageModel:
    """Fit weights to (language, buckets, counts) rows; every fifth row of a language only serves the temperature."""
    languages = sorted({row[0] for row in rows})
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    data = [(languages.index(lang), *model.features(at, counts)) for lang, at, counts in rows]
    held, used, seen = [], [], [0] * len(languages)
    for row in data:
        seen[row[0]] += 1
        (used if seen[row[0]] % 5 else held).append(row)
    # z holds gradients corrected by the learning rates, g their squares; the bias is unpenalised
    z, g = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(used)):
            label, at, x = used[i]
            slow = (1 + np.sqrt(g[at])) / rate
            w = np.where(np.abs(z[at]) <= l1, 0, (np.sign(z[at]) * l1 - z[at]) / (slow + l2))
            wrong = softmax(x @ w + model.bias)
            wrong[label] -= 1
            step = x[:, None] * wrong
            z[at] += step - (np.sqrt(g[at] + step**2) - np.sqrt(g[at])) / rate * w
            g[at] += step**2
            model.bias -= 0.01 * wrong
    model.weights = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(g)) / rate + l2))
    if held:
        scores = np.array([x @ model.weights[at] + model.bias for _, at, x in held])
        truth = np.array([label for label, _, _ in held])

        def loss(t: float) -> float:
            return -np.log(softmax(scores / t)[np.arange(len(held)), truth] + 1e-12).mean()

        model.temperature = float(min(np.geomspace(0.02, 5, 60), key=loss))
    return model


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            if text.is_valid:
                seen += gram_counts(text.as_py()) > 0
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], ["bucket", "docs"])


@F.arrow_udf(T.StructType().add("bucket", T.ArrayType(T.IntegerType())).add("n", T.ArrayType(T.IntegerType())))
def _counts(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        counts = gram_counts(text.as_py())
        at = np.flatnonzero(counts)
        out.append({"bucket": at.astype(np.int32), "n": counts[at].astype(np.int32)})
    return pa.array(out, _COUNTS)


def train(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from the text and lang columns of ``docs``.

    Document frequencies cover all rows; the regression is fitted to at most
    ``per_language`` different texts of each language, picked by a hash of the
    text; only the texts picked are moved.
    """
    seen = docs.select("text").mapInArrow(_document_frequencies, "bucket int, docs bigint")
    frequencies = np.zeros(BUCKETS)
    for row in seen.groupBy("bucket").agg(F.sum("docs").alias("docs")).collect():  # one row per bucket
        frequencies[row["bucket"]] = row["docs"]
    idf = np.log((1 + docs.count()) / (1 + frequencies)) + 1
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("hash"))
    by_hash = Window.partitionBy("lang").orderBy("hash")
    picked = labelled.select("lang", "hash").distinct().withColumn("at", F.row_number().over(by_hash))
    picked = picked.where(F.col("at") <= per_language)
    sample = labelled.join(picked, ["lang", "hash"]).groupBy("lang", "at").agg(F.min("text").alias("text"))
    sample = sample.select("lang", "at", _counts("text").alias("counts")).orderBy("at", "lang")
    rows = [
        (row["lang"], np.array(row["counts"]["bucket"], np.int32), np.array(row["counts"]["n"], np.float32))
        for row in sample.toLocalIterator()
    ]
    return fit(rows, idf)


def _identifier(shared: Broadcast):
    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageModel(**shared.value)
        for texts in batches:
            out = []
            for text in texts.to_pylist():
                if not model.languages or not has_letters(text):
                    out.append({"lang": "und", "score": 0.0})
                    continue
                p = model.probabilities(gram_counts(text))
                out.append({"lang": model.languages[p.argmax()], "score": float(p.max())})
            yield pa.array(out, _LANGUAGE)

    return identify


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score, the probability of that language."""
    identify = _identifier(docs.sparkSession.sparkContext.broadcast(vars(model)))
    return (
        docs.withColumn("_language", identify("text"))
        .withColumn("lang_pred", F.col("_language.lang"))
        .withColumn("score", F.col("_language.score"))
        .drop("_language")
    )


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 4) == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
