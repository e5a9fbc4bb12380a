"""Choose the documents that look most like a target text collection.

Runs of words are hashed into buckets.  A bucket's gain is the logarithm of
how much more often the target uses it than the corpus does, and a document
weighs the mean gain of its runs.  With Gumbel noise added to the weights,
taking the highest scores is a random draw without replacement in which a
document's chance grows with its weight.  The noise comes from the document's
id and a seed, so the same rows give the same draw.

Every batch of texts interns its runs in an open-addressed hash table: the
xxhash64 key says where to look, the bytes decide whether two runs are the
same.  So each distinct run is put into its bucket once, and all occurrences
find their gain through the slot they share.  A pass over the corpus counts
the buckets, a second one weighs the documents; only tables as large as the
number of buckets leave the tasks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case.

Defined results for unusual rows: a null or wordless text has no runs, weight
0, and is never drawn; a null id counts as an empty one; rows that repeat an
id get the same noise; equal scores are taken by smaller id.  An empty target
gives every bucket a gain by the corpus alone, an empty corpus gives no rows.
Columns of the input that carry a result's name are replaced.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.llm.decontamination import WORD_BYTES
from landbook.llm.tables import read_table
from landbook.operators.numbering import number_within
from landbook.session import checkpointed

#: Runs of words that share one hash table.
INTERNED_AT_ONCE = 200_000

WEIGHED = "struct<n_words:bigint,n_features:bigint,weight:bigint>"


class RunTable:
    """Runs of words in an open-addressed hash table.

    ``slots`` has the slot of every run; equal runs share one.  ``buckets``
    and ``counts`` have the bucket and the number of occurrences by slot.
    """

    def __init__(self, runs: list[bytes], buckets: int):
        size = 1 << max(4, (2 * len(runs)).bit_length())
        keys = np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64, len(runs))
        texts = np.empty(len(runs), object)
        texts[:] = runs
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        holder = np.full(size, -1, np.int64)
        left = np.arange(len(runs))
        while len(left):
            at = self.slots[left]
            free = holder[at] < 0
            holder[at[free]] = left[free]  # of several runs that meet at a free slot, one stays
            there = holder[at]
            same = keys[there] == keys[left]
            same[same] = texts[there[same]] == texts[left[same]]
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        used = np.flatnonzero(holder >= 0)
        self.buckets[used] = np.fromiter(map(zlib.crc32, texts[holder[used]]), np.int64, len(used)) % buckets


def _runs(text: bytes | None, longest: int) -> tuple[int, list[bytes]]:
    """Number of words, and every run of 1 to ``longest`` consecutive words."""
    words = text.translate(WORD_BYTES).split() if text else []
    more = [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), words + more


def _interned(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[list[int], list[int], RunTable]]:
    """Word and run counts of some documents after another, with the table of their runs."""
    words, lengths, runs = [], [], []
    for text in texts:
        n, own = _runs(text.as_py(), longest)
        words.append(n)
        lengths.append(len(own))
        runs += own
        if len(runs) >= INTERNED_AT_ONCE:
            yield words, lengths, RunTable(runs, buckets)
            words, lengths, runs = [], [], []
    if words:
        yield words, lengths, RunTable(runs, buckets)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of the column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, table in _interned(batch.column("text"), longest, buckets):
                total += np.bincount(table.buckets, table.counts, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    buckets = len(corpus)
    wanted = (target + 1.0) * (corpus.sum() + buckets)
    return np.floor(1000 * np.log(wanted / ((corpus + 1.0) * (target.sum() + buckets)))).astype(np.int64)


def _weigher(shared: Broadcast, longest: int):
    """A column function from texts to their counts and mean gain."""

    @F.arrow_udf(WEIGHED)
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gains = shared.value
        for texts in batches:
            columns = [[], [], []]
            for words, lengths, table in _interned(texts, longest, len(gains)):
                ends = np.cumsum([0, *lengths])
                sums = np.concatenate([[0], np.cumsum(gains[table.buckets][table.slots])])[ends]
                means = np.diff(sums) // np.maximum(lengths, 1)
                for column, more in zip(columns, (words, lengths, means.tolist())):
                    column += more
            yield pa.StructArray.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"]
            )

    return weigh


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed value that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share)))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; rank is null for those not drawn.

    ``docs`` needs doc_id and text, ``target`` text.  ``percent`` of the
    documents with at least ``least_words`` words are drawn.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    weighed = docs.select("doc_id", _weigher(shared, longest)(F.col("text").cast("binary")).alias("of"))
    scored = checkpointed(
        weighed.select(
            "doc_id",
            "of.n_features",
            "of.weight",
            (F.col("of.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
            (F.col("of.n_words") < least_words).alias("short"),
        )
    )
    drawn = scored.where(~F.col("short")).count() * percent // 100
    ranked = number_within(scored.withColumn("_falling", -F.col("score")), ["short"], ["_falling", "doc_id"], "_place")
    rank = F.when(~F.col("short") & (F.col("_place") <= drawn), F.col("_place").cast("long"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def target_draw_job(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return draw_like_target(docs, read_table(spark, folder, "benchmark"))
