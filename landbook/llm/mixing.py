"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words.  Every document of a source is
expected ``target / source words`` times in the mix.  The documents of a
source are put in a fixed order, their expected copies are summed up along
it, one random offset is added, and a document is emitted once for every
whole number its stretch of the running sum crosses.  So each document gets
its expected copies rounded down or up, and a source's total is off by less
than one copy.

The order runs through slices of a source and by size within a slice, which
spreads the extra copies evenly over short and long documents.  Slices also
split a source that holds much of the corpus over many tasks.

Defined results for unusual rows: a null text has size 0; null sources form
one source that sorts last; repeated rows and ties count as separate
documents; a source without words has a target of 0 and gives no copies; an
empty table gives an empty plan.  Columns of the input that carry a result's
name are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landbook.llm.tables import read_table, small_enough, word_count
from landbook.session import checkpointed

#: Rows up to which a table of sources or slices is broadcast.
BROADCAST_ROWS = 200_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_rows, source_size, target) for every source of ``sizes``.

    Sources in code point order, nulls last, take ``weights`` in turn.
    Together they get ``share`` times all words, split by weight.  No target
    exceeds ``most`` times its source's words; what a source cannot take is
    shared among the others by weight.  Since a source reaches its ceiling
    earlier the lower ``ceiling / weight`` is, one ordered pass finds the
    level at which the rest share what is left.
    """
    stats = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("source_rows"), F.sum("size").alias("source_size"))
    # one row per source from here on, so a single ordered window is small
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(everything) - 1) % len(weights)
    level = Window.orderBy("full_at", "turn", F.col("source").asc_nulls_last())
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    return (
        stats.withColumn("turn", turn)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1))
        .withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("ceiling") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(whole) * F.lit(float(share)))
        .withColumn("rest", F.col("total") - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
        .withColumn("share_here", F.col("rest") / F.sum("weight").over(onwards))
        # the first source that its share does not fill sets the level for all after it; taking
        # ceilings of later ones from the rest only gives less, so it is the greatest such share
        .withColumn("level", F.max(F.when(F.col("share_here") <= F.col("full_at"), F.col("share_here"))).over(whole))
        .withColumn("target", F.least("ceiling", F.coalesce(F.col("level") * F.col("weight"), F.col("ceiling"))))
        .select("source", "source_rows", "source_size", "target")
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    slice_rows: int = 50_000,
) -> DataFrame:
    """``docs`` with size, source_size, target and copies (how often the mix holds the row).

    ``docs`` needs doc_id, text and source.  The same rows, weights and seed
    give the same copies on every run.
    """
    made = ["size", "source_size", "target", "copies"]
    sized = docs.drop(*made).withColumn("size", word_count(F.col("text")))
    sources = checkpointed(source_targets(sized.select("source", "size"), weights, share, most))
    sources = sources.select(
        F.struct("source", "source_rows", "source_size", "target").alias("_of"),
        F.col("source").alias("_source"),
        F.ceil(F.col("source_rows") / slice_rows).alias("_slices"),
    )
    tagged = (
        sized.join(small_enough(sources, BROADCAST_ROWS), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_slice", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_slices")))
        .drop("_slices")
    )
    slices = checkpointed(tagged.groupBy("_source", "_slice").agg(F.count(F.lit(1)).alias("_rows")))
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("_source").alias("_s"),
        F.col("_slice").alias("_l"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    placed = tagged.join(
        small_enough(slices, BROADCAST_ROWS),
        F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_l")),
    )
    by_size = Window.partitionBy("_source", "_slice").orderBy("size", "doc_id")
    # twenty bits keep sum and offset exact in a double for up to 2^32 copies
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rate = F.when(F.col("_of.source_size") > 0, F.col("_of.target") / F.col("_of.source_size")).otherwise(0.0)
    place = F.col("_before") + F.row_number().over(by_size)
    return (
        placed.withColumn("_place", place)
        .withColumn("copies", F.floor(rate * F.col("_place") + offset) - F.floor(rate * (F.col("_place") - 1) + offset))
        .withColumn("source_size", F.col("_of.source_size"))
        .withColumn("target", F.col("_of.target"))
        .drop("_of", "_source", "_slice", "_s", "_l", "_before", "_place")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as planned, numbered by ``copy`` from 1."""
    planned = plan_mix(docs.drop("copy"), **options)
    return (
        planned.where(F.col("copies") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .drop("size", "source_size", "target", "copies")
    )


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return plan_mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
