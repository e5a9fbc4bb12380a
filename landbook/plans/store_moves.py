"""Rewriting the property store: into one snapshot, or into another file format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook import schema as S
from landbook.plans.loads import monthly_load, seeded_store
from landbook.session import run_dir
from landbook.sources import tables
from landbook.sources.store import PropertyStore


def store_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """All transactions of the store after its monthly batches went into one snapshot."""
    store = seeded_store(spark, folder, "store_compaction")
    monthly_load(store, tables.pp_monthly(spark, folder))
    store.copy_to(store)
    return store.transactions().select(*S.TRANSACTION_COLUMNS)


def compare_copy(original: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: n_rows of ``copy``, and how many rows it lacks (n_missing) or has too many (n_extra).

    Rows are compared on all columns and count as often as they occur.
    """
    sides = original.withColumns({"_a": F.lit(1), "_b": F.lit(0)}).unionByName(
        copy.withColumns({"_a": F.lit(0), "_b": F.lit(1)})
    )
    rows = sides.groupBy(*original.columns).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    sums = {"n_rows": F.col("_b"), "n_missing": F.greatest(F.col("_a") - F.col("_b"), F.lit(0)),
            "n_extra": F.greatest(F.col("_b") - F.col("_a"), F.lit(0))}
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()])


def store_migration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored tables to ORC and JSON, and compare every copy with its original."""
    store, root = seeded_store(spark, folder, "store_migration"), run_dir(spark, "store_migration")
    compared = []
    for storage in ("orc", "json"):
        copy = PropertyStore(spark, f"{root}/{storage}", format=storage)
        store.copy_to(copy)
        pairs = {
            "property_store": (store.base_properties, copy.properties()),
            "transaction_store": (store.base_transactions, copy.transactions()),
            "id_counters": (store.base_counters, copy.committed_output("counters").select(*S.COUNTERS.names)),
        }
        for name, (original, copied) in pairs.items():
            labels = [F.lit(name).alias("table_name"), F.lit(storage).alias("storage_format")]
            compared.append(compare_copy(original, copied).select(*labels, "n_rows", "n_missing", "n_extra"))
    return reduce(DataFrame.unionByName, compared)
