"""Exact top-k rows per group in two stages.

A window over a whole group sorts every row of the group in one task.  Here
each group is first cut into hash buckets and the top k of every bucket are
kept; the overall top k of a group is always among those, so the second,
exact ranking sees at most k x buckets rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    bucket_cols: list[str],
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (a total order), with ``rank_col``.

    ``bucket_cols`` spread a group's rows over ``buckets`` hash buckets.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_cols]), F.lit(buckets))
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final).cast("int")).where(
        F.col(rank_col) <= k
    )
