"""Reading the corpus tables and a few column helpers the jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.session import run_dir

#: A word is a run of bytes other than space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]++"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back; compressed, unlike a checkpoint."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets``: a split that never changes."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def small_enough(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    ``df`` should be cheap to count, such as a checkpointed aggregate.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
