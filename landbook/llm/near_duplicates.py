"""Group documents that share most of their five-word shingles.

Two documents are linked if their sets of distinct shingles have a Jaccard
similarity of 0.75 or more; linked documents form groups.

1.  Each set is sampled by 128 MinHash functions.  The samples are used twice:
    four at a time as 32 band keys, which two linked documents share at least
    one of with a probability above 0.999994, and folded into an odd sketch, a
    bitmap in which every sample flips one bit.  The bits in which two sketches
    differ tell how many samples differ, most precisely for similar sets.
2.  Documents with equal sets are collapsed into one node.
3.  In every bucket of a band the node with the smallest id leads.  Each node is
    checked, by sketch and then on the full sets, against the leader that it
    shares most buckets with.  The links found join most nodes, with one
    pair per node instead of all pairs.
4.  In buckets that still hold nodes of different groups, these are compared
    across groups in blocks, by sketch and then on the full sets, so that no
    link is missed because neither end was the smallest.  A first pass takes
    the closest pair of every two groups only, a second one all pairs that are
    still in two groups.  The largest group of a bucket stays in place and only
    meets the strangers in it.  Bitmaps of the whole set, short ones first and
    then ones that grow with the text, rule out most pairs just below the limit:
    two bitmaps never differ in more bits than the sets do in shingles, so no
    link is lost by them.

Defined results for unusual rows: a document without words or text has no
shingles and no links; one with fewer than five words has its whole text as a
single shingle; a null doc_id takes no part; rows that repeat a doc_id count as
one document with several texts.  Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landbook.llm.tables import read_table, small_enough
from landbook.operators.components import connected_components
from landbook.session import checkpointed

WORDS = 5
SAMPLES, BANDS = 128, 32
SKETCH_BITS = 1024
#: Similarity of two documents from which on they are linked, as a ratio of integers.
LINKED = (75, 100)
#: Estimates below this are four standard errors from a link and are not checked further.
WORTH_CHECKING = 0.6
#: Nodes of one bucket that are compared with each other, or with as many others, at a time.
BLOCK = 512
#: Ids up to which a list of documents is broadcast.
BROADCAST_IDS = 200_000

_RANDOM = np.random.default_rng(20)
FACTORS = (_RANDOM.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1))[:, None]
OFFSETS = _RANDOM.integers(0, 1 << 32, SAMPLES, np.uint32)[:, None]
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit integers over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    if not width:
        return hashed
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * _PRIME + hashed[k : len(words) - width + 1 + k]
    return np.unique(mixed(total))


def min_hashes(found: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set of shingles."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    parts = [(FACTORS * short[i : i + 8192] + OFFSETS).min(axis=1) for i in range(0, len(short), 8192)]
    return np.min(parts, axis=0)


def parities(hashes: np.ndarray) -> np.ndarray:
    """Bitmap of the parity with which hashes fall on each bit, as 64-bit integers."""
    bits = hashes % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    return parities(mixed(samples.astype(np.uint64) * _PRIME + np.arange(SAMPLES, dtype=np.uint64)))


def sketch_distance(similarity: float) -> int:
    """Number of differing sketch bits expected of two sets with this similarity."""
    return int(SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def band_keys(samples: np.ndarray) -> np.ndarray:
    rows = samples.reshape(BANDS, -1).astype(np.uint64)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in rows.T:
        total = mixed(total * _PRIME + column)
    return total.view(np.int64)


_SIGNATURE = (
    T.StructType()
    .add("n", T.LongType())
    .add("same", T.BinaryType())
    .add("bands", T.ArrayType(T.LongType()))
    .add("sketch", T.ArrayType(T.LongType()))
    .add("whole", T.ArrayType(T.LongType()))
)
_LONGS = pa.list_(pa.int64())
_SIGNATURE_ARROW = pa.struct(
    [("n", pa.int64()), ("same", pa.binary()), ("bands", _LONGS), ("sketch", _LONGS), ("whole", _LONGS)]
)


@F.arrow_udf(_SIGNATURE)
def signature(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        found = shingles(text.as_py())
        if len(found):
            samples = min_hashes(found)
            same = xxhash.xxh3_128_digest(found.tobytes())
            sketches = {"sketch": odd_sketch(samples), "whole": parities(found)}
            out.append({"n": len(found), "same": same, "bands": band_keys(samples), **sketches})
        else:
            out.append({"n": 0, "same": None, "bands": None, "sketch": None, "whole": None})
    return pa.array(out, _SIGNATURE_ARROW)


@F.arrow_udf(T.BooleanType())
def linked(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts are similar enough, by their full sets."""
    out, last, a = [], None, None
    for x, y in zip(left.to_pylist(), right.to_pylist()):
        if x != last:
            last, a = x, shingles(x)
        b = shingles(y)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(LINKED[1] * both >= LINKED[0] * (len(a) + len(b) - both))
    return pa.array(out, pa.bool_())


def _compare_blocks(batches: Iterator[pa.RecordBatch], closest: bool) -> Iterator[pa.RecordBatch]:
    """Close pairs across groups, from rows sorted by bucket and pair of blocks.

    With ``closest``, every two groups of a pair of blocks only give their
    closest pair.
    """
    most = sketch_distance(WORTH_CHECKING)
    rest = None
    for batch in _with_end(batches):
        table = rest if batch is None else pa.Table.from_batches([batch])
        if batch is not None and rest is not None:
            table = pa.concat_tables([rest, table])
        if table is None or not len(table):
            continue
        keys = np.stack([table[c].to_numpy() for c in ("bucket", "row", "column")], axis=1)
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        cut = len(table) if batch is None else int(edges[-1]) if len(edges) else 0
        rest = table.slice(cut)
        if not cut:
            continue
        node, group, block, n = (table[c].to_numpy()[:cut] for c in ("node", "group", "block", "n"))
        sketch, whole = (
            table[c].slice(0, cut).combine_chunks().flatten().to_numpy().view(np.uint64).reshape(cut, -1)
            for c in ("sketch", "whole")
        )
        left, right = [], []
        for a, b in zip([0, *edges[edges < cut]], [*edges[edges < cut], cut]):
            rows = np.arange(a, b)
            one, other = rows[block[a:b] == keys[a, 1]], rows[block[a:b] == keys[a, 2]]
            apart = group[one][:, None] != group[other][None, :]
            if keys[a, 1] == keys[a, 2]:
                apart &= one[:, None] < other[None, :]
            i, j = np.nonzero(apart)
            i, j = one[i], other[j]
            differ = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1)
            near = differ <= most
            i, j, differ = i[near], j[near], differ[near]
            apart = np.bitwise_count(whole[i] ^ whole[j]).sum(axis=1, dtype=np.int64)
            near = apart * sum(LINKED) <= (n[i] + n[j]) * (LINKED[1] - LINKED[0])
            i, j, differ = i[near], j[near], differ[near]
            if closest and len(i):
                low, high = np.minimum(group[i], group[j]), np.maximum(group[i], group[j])
                order = np.lexsort((differ, high, low))
                low, high = low[order], high[order]
                first = np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
                i, j = i[order][first], j[order][first]
            left.append(node[i])
            right.append(node[j])
        x, y = np.concatenate(left), np.concatenate(right)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["src", "dst"])


_WIDE = T.StructType().add("n", T.LongType()).add("bits", T.BinaryType())


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


@F.arrow_udf(_WIDE)
def wide_bitmap(texts: pa.Array) -> pa.Array:
    """Bitmap of the parity of a text's shingles on four to eight bits for each."""
    out = []
    for text in texts:
        found = shingles(text.as_py())
        bits = max(1024, 1 << int(4 * len(found)).bit_length())
        odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        out.append({"n": len(found), "bits": np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()})
    return pa.array(out, pa.struct([("n", pa.int64()), ("bits", pa.binary())]))


@F.arrow_udf(T.BooleanType())
def may_be_linked(left: pa.Array, right: pa.Array) -> pa.Array:
    """False if two bitmaps differ in more bits than the shingles of linked texts can."""
    out = []
    for x, y in zip(left.to_pylist(), right.to_pylist()):
        a, b = sorted((np.frombuffer(side["bits"], np.uint64) for side in (x, y)), key=len)
        # a longer bitmap folds into a shorter one
        differ = int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())
        out.append(differ * sum(LINKED) <= (x["n"] + y["n"]) * (LINKED[1] - LINKED[0]))
    return pa.array(out, pa.bool_())


def _both_ends(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both documents as left and right."""
    right = pairs.join(values.select(F.col("doc_id").alias("dst"), F.col(column).alias("right")), "dst")
    return right.join(values.select(F.col("doc_id").alias("src"), F.col(column).alias("left")), "src")


def _with_id(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents of ``pairs``; texts are only shuffled for more ids than fit a broadcast."""
    ids = pairs.select(F.col("src").alias("doc_id")).union(pairs.select("dst")).distinct()
    return docs.join(small_enough(ids, BROADCAST_IDS), "doc_id", "left_semi")


def _confirmed(pairs: DataFrame, docs: DataFrame, many: bool = True) -> DataFrame:
    """The pairs (src, dst) whose documents are linked on their full sets.

    Where a document may have ``many`` pairs, bitmaps that are much smaller
    than the texts rule most of the others out first.
    """
    pairs = checkpointed(pairs.distinct())
    if many:
        bitmaps = checkpointed(_with_id(docs, pairs).select("doc_id", wide_bitmap("text").alias("wide")))
        pairs = _both_ends(pairs, bitmaps, "wide").where(may_be_linked("left", "right"))
        pairs = checkpointed(pairs.select("src", "dst").distinct())
    texts = checkpointed(_with_id(docs, pairs))
    return checkpointed(_both_ends(pairs, texts, "text").where(linked("left", "right")).select("src", "dst").distinct())


def _crossing_pairs(nodes: DataFrame, shared: DataFrame, groups: DataFrame, closest: bool) -> DataFrame:
    """Pairs (src, dst) of nodes that share a bucket, not a group, and have close sketches."""
    groups = groups.select(F.col("node").alias("_node"), "label")
    placed = shared.join(groups, F.col("node") == F.col("_node"), "left").select(
        "node", F.coalesce("label", "node").alias("group"), "bucket"
    )
    placed = checkpointed(placed)
    sizes = placed.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("size"))
    open_buckets = (
        sizes.groupBy("bucket")
        .agg(F.max_by("group", F.struct("size", "group")).alias("main"), F.max("size").alias("most"), F.sum("size").alias("all"))
        .where("all > most")
        .select(
            "bucket",
            "main",
            F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int").alias("strange"),
            F.ceil(F.col("most") / BLOCK).cast("int").alias("usual"),
        )
    )
    # members of the main group only meet the blocks of strangers, which meet all blocks
    stranger = F.col("group") != F.col("main")
    block = F.when(stranger, F.pmod(F.xxhash64("node"), F.col("strange"))).otherwise(
        F.col("strange") + F.pmod(F.xxhash64("node"), F.col("usual"))
    )
    met = F.col("strange") + F.when(stranger, F.col("usual")).otherwise(0)
    spread = (
        placed.join(open_buckets, "bucket")
        .withColumn("block", block.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
        .select(
            "bucket",
            F.least("block", "other").alias("row"),
            F.greatest("block", "other").alias("column"),
            "block",
            "node",
            "group",
        )
        .join(nodes.select("node", "n", "sketch", "whole"), "node")
        .repartition("bucket", "row", "column")
        .sortWithinPartitions("bucket", "row", "column")
    )
    return spread.mapInArrow(lambda batches: _compare_blocks(batches, closest), "src bigint, dst bigint")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of ``docs``.

    ``docs`` needs doc_id and text.  component_id is the smallest doc_id of the
    document's group.
    """
    docs = docs.select("doc_id", "text")
    signed = checkpointed(docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"))
    nodes = signed.where("same is not null and doc_id is not null")
    nodes = checkpointed(
        nodes.groupBy("same").agg(
            F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n", "bands", "sketch", "whole")]
        )
    )
    bucketed = nodes.select("node", F.explode("bands").alias("bucket"))
    leaders = bucketed.groupBy("bucket").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("size"))
    # most buckets hold one node and are done with
    shared = checkpointed(bucketed.join(leaders.where("size > 1").drop("size"), "bucket"))
    # the leader that a node meets in most buckets is the most similar one
    closest = shared.where("node != leader").groupBy("node").agg(F.mode("leader", True).alias("leader"))
    sketches = nodes.select(F.col("node").alias("_node"), F.col("sketch").alias("_sketch"))
    differ = F.aggregate(
        F.zip_with("a", "b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits
    )
    close = (
        closest.join(sketches, F.col("node") == F.col("_node"))
        .select("leader", "node", F.col("_sketch").alias("a"))
        .join(sketches, F.col("leader") == F.col("_node"))
        .withColumn("b", F.col("_sketch"))
        .where(differ <= sketch_distance(WORTH_CHECKING))
        .select(F.col("leader").alias("src"), F.col("node").alias("dst"))
    )
    links = _confirmed(close, docs, many=False)
    groups = connected_components(links)
    # closest pairs first: the links among them join most groups, which leaves few pairs to the full comparison
    for closest in (True, False):
        found = _confirmed(_crossing_pairs(nodes, shared, groups, closest), docs)
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(links)
    groups = groups.select(F.col("node").alias("_node"), "label")
    named = nodes.join(groups, F.col("node") == F.col("_node"), "left").select(
        F.col("same").alias("_same"), F.coalesce("label", "node").alias("component_id")
    )
    return signed.select("doc_id", "n", "same").join(named, F.col("same") == F.col("_same"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with just the document of the smallest id of every group."""
    copies = group_near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and whether it is kept."""
    grouped = group_near_duplicates(read_table(spark, folder, "documents"))
    return grouped.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
