"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments of 16 bits, and each segment has an index from its
value to the codes that hold it.  Two codes that differ in at most r bits
differ in at most r / segments bits in one segment.  So a query first looks up
its own segment values, then all values one bit away, then two, and so on, and
compares full codes with what it finds.  After radius s every code closer than
segments * (s + 1) bits has been seen; the query is done once its k-th best
distance lies below that.

Equal codes are indexed once, with the smallest ids that hold them, and equal
queries are searched once.  The codes are dealt to shards and the queries to
blocks; every block meets every shard in a group of its own, which builds the
shard's index once, and the best of all shards are merged.

Defined results for unusual rows: a row with a null id or code, or one that is
empty or holds a null, is neither indexed nor searched; codes of different
lengths are never compared; a query never finds its own id; neighbours at equal
distance go by id; repeated rows count once; fewer than k rows are returned if
there are no more.  Extra columns are not read.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landbook.llm.tables import read_table

SEGMENT = 16
#: Distinct codes in a shard of the index, and distinct queries in a block.
SHARD, BLOCK = 1_000_000, 1024


def code_of(vector: Column) -> Column:
    """The signs of a vector's numbers as 64-bit integers; null for null or empty vectors.

    A vector's last word is filled up with zeros.
    """
    return F.when(F.size(vector) > 0, _signs(vector))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _signs(vectors: pa.Array) -> pa.Array:
    out = []
    for vector in vectors.to_pylist():
        if not vector:
            out.append(None)
            continue
        bits = np.array([x is not None and x > 0 for x in vector])
        out.append(np.packbits(np.pad(bits, (0, -len(bits) % 64))).view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


@cache
def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), radius)], np.int64)


class Index:
    """Segment indexes over the rows of a matrix of 64-bit words."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.segments = codes.view(np.uint16).T.astype(np.int64)
        self.order = np.argsort(self.segments, axis=1, kind="stable")
        values = np.arange((1 << SEGMENT) + 1)
        self.begin = [np.searchsorted(s[o], values) for s, o in zip(self.segments, self.order)]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of all codes up to the k-th best distance, ties included."""
        parts = query.view(np.uint16).astype(np.int64)
        seen = np.zeros(len(self.codes), bool)
        rows, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT + 1):
            found = []
            for part, order, begin in zip(parts, self.order, self.begin):
                values = part ^ flips(radius)
                start, size = begin[values], begin[values + 1] - begin[values]
                at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
                found.append(order[at])
            new = np.unique(np.concatenate(found))
            new = new[~seen[new]]
            seen[new] = True
            rows = np.concatenate([rows, new])
            distances = np.concatenate([distances, np.bitwise_count(self.codes[new] ^ query).sum(axis=1)])
            covered = len(parts) * (radius + 1) - 1
            if len(rows) == len(self.codes) or np.count_nonzero(distances <= covered) >= k:
                break
        if len(rows) > k:
            near = distances <= np.partition(distances, k - 1)[k - 1]
            rows, distances = rows[near], distances[near]
        return rows, distances


def _matrix(table: pa.Table) -> np.ndarray:
    return table["code"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(table), -1)


def _search(k: int):
    """The nearest codes of a shard for each query of a block."""

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        schema = pa.schema([("query", pa.list_(pa.int64())), ("code", pa.list_(pa.int64())), ("distance", pa.int32())])
        if not len(shard) or not len(block):
            return schema.empty_table()
        codes, queries = _matrix(shard), _matrix(block)
        index = Index(codes)
        rows, distances = zip(*(index.nearest(q, k) for q in queries))
        of = np.repeat(np.arange(len(queries)), [len(r) for r in rows])
        columns = [
            pa.array(list(queries[of].view(np.int64)), pa.list_(pa.int64())),
            pa.array(list(codes[np.concatenate(rows)].view(np.int64)), pa.list_(pa.int64())),
            pa.array(np.concatenate(distances).astype(np.int32)),
        ]
        return pa.Table.from_arrays(columns, schema=schema)

    return search


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(id, rank, neighbour, distance): the k nearest ``rows`` of every row of ``queries``.

    Both need id and code, an array of 64-bit integers.
    """
    usable = "id is not null and size(code) > 0 and not exists(code, word -> word is null)"
    known = rows.where(usable).select("id", "code").distinct()
    # no query needs more than the k + 1 smallest ids of a code, its own included
    by_id = Window.partitionBy("code").orderBy("id")
    holders = known.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1)
    asked = queries.where(usable).select("id", "code").distinct()

    codes, wanted = known.select("code").distinct(), asked.select("code").distinct()
    shards, blocks = 1 + codes.count() // SHARD, 1 + wanted.count() // BLOCK

    def dealt(codes: DataFrame, part: str, parts: int, meets: str, others: int):
        """Codes in ``parts`` parts, each of which goes to all ``others`` parts of the other side."""
        return codes.select(
            "code",
            F.size("code").alias("width"),
            F.pmod(F.xxhash64("code"), F.lit(parts)).cast("int").alias(part),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(meets),
        ).groupBy("width", "shard", "block")

    # one more than k, as a query may find itself
    found = (
        dealt(codes, "shard", shards, "block", blocks)
        .cogroup(dealt(wanted, "block", blocks, "shard", shards))
        .applyInArrow(_search(k + 1), "query array<bigint>, code array<bigint>, distance int")
    )
    nearest = Window.partitionBy("id").orderBy("distance", "neighbour")
    return (
        asked.join(found, asked["code"] == found["query"])
        .select("id", found["code"].alias("code"), "distance")
        .join(holders.select(F.col("id").alias("neighbour"), "code"), "code")
        .where("id != neighbour")
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("id", "rank", "neighbour", "distance")
    )


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest codes of every twentieth embedding among all of them."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), code_of(F.col("embedding")).alias("code"))
    return nearest_codes(rows, rows.where(F.col("id") % 20 == 0)).withColumnRenamed("id", "vec_id")
