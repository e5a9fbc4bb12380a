"""Turn a damaged property store into a sound one.

IDs and addresses may point at each other many to many: an address holds
several IDs after a failed match, an ID sits on several addresses after a
counter fell behind.  An ID on several addresses says nothing about its sales,
so it is void; every address keeps the best ID that is its own, or gets a new
one.  Sales follow their ID to the address that it stands for.

The repaired tables replace the stored ones in one commit, so a repair that
stops leaves the store as it was.  Repairing a sound store changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook import schema as S
from landbook.functions.address import KEY, format_property_id, id_number, with_stored_key
from landbook.operators.numbering import number_within
from landbook.plans.loads import seeded_store
from landbook.plans.store_checks import rebuild_counters
from landbook.session import checkpointed
from landbook.sources.store import HISTORY_BATCH, PropertyStore

PLACE = ["Postcode", "TownCity", "District", "County"]


def void_ids(keyed: DataFrame) -> DataFrame:
    """IDs that stand on several addresses."""
    pairs = keyed.select("PropertyID", *KEY).distinct()
    return pairs.groupBy("PropertyID").count().where("count > 1").select("PropertyID", F.lit(True).alias("void"))


def kept_ids(keyed: DataFrame, void: DataFrame, counters: DataFrame) -> DataFrame:
    """One row for each address: key, kept (its ID), place fields, batch, n_merged.

    An address keeps its own ID with the highest number; those without one
    are numbered on from the highest number known for their outward code.
    """
    own = F.col("void").isNull()
    rank = F.struct(own, id_number("PropertyID"), "PropertyID", *PLACE)
    addresses = keyed.join(void, "PropertyID", "left").groupBy(*KEY).agg(
        F.max_by(F.struct("PropertyID", *PLACE), rank).alias("best"),
        F.count_distinct(F.when(own, F.col("PropertyID"))).alias("n_own"),
        F.min("batch").alias("batch"),
    )
    addresses = checkpointed(addresses)
    without = addresses.where("n_own = 0")
    last = rebuild_counters(keyed, counters).select("outcode", F.col("last_seq_new").alias("last"))
    numbered = number_within(without, ["outcode"], ["paon", "saon", "street", "locality"], "n").join(last, "outcode", "left")
    new = numbered.withColumn("kept", format_property_id("outcode", F.coalesce("last", F.lit(0)) + F.col("n"))).drop("n", "last")
    kept = addresses.where("n_own > 0").withColumn("kept", F.col("best.PropertyID")).unionByName(new)
    merged = F.greatest(F.col("n_own") - 1, F.lit(0)).alias("n_merged")
    return checkpointed(kept.select(*KEY, "kept", *[f"best.{c}" for c in PLACE], "batch", merged))


def moved_sales(transactions: DataFrame, keyed: DataFrame, void: DataFrame, kept: DataFrame) -> DataFrame:
    """Every sale once with the ID it belongs to, and a reason instead if there is none."""
    own = keyed.select("PropertyID", *KEY).distinct().join(void, "PropertyID", "left_anti")
    now = own.join(kept.select(*KEY, "kept"), KEY).select("PropertyID", "kept")
    found = transactions.join(now, "PropertyID", "left").join(void, "PropertyID", "left")
    reason = F.when(F.col("void"), "void_id").when(F.col("kept").isNull(), "unknown_id").alias("reason")
    fields = [c for c in S.TRANSACTION_COLUMNS if c != "PropertyID"]
    moved = found.select(F.coalesce("kept", "PropertyID").alias("PropertyID"), *fields, "batch", reason)
    # copies that stood under two IDs of one address meet only now
    return moved.groupBy(*S.TRANSACTION_COLUMNS, "reason").agg(F.min("batch").alias("batch"))


def repair_store(store: PropertyStore) -> DataFrame:
    """Repair ``store``; returns its properties with n_merged and n_sales.

    Sales of void and unknown IDs go to the store's quarantine, with the reason.
    """
    properties = store.rows("properties").groupBy(*S.PROPERTY_COLUMNS).agg(F.min("batch").alias("batch"))
    keyed = checkpointed(with_stored_key(properties))
    void, counters = checkpointed(void_ids(keyed)), store.counters()
    kept = kept_ids(keyed, void, counters)
    sales = checkpointed(moved_sales(store.rows("transactions"), keyed, void, kept))
    names = {"PropertyID": "kept", "PAON": "paon", "SAON": "saon", "Street": "street", "Locality": "locality"}
    repaired = kept.select(*[F.col(c).alias(name) for name, c in names.items()], *PLACE, "batch", "n_merged")
    known = rebuild_counters(repaired, rebuild_counters(keyed, counters).select("outcode", F.col("last_seq_new").alias("last_seq")))
    caught_up = known.where("outcode is not null").select(
        "outcode", F.col("last_seq_new").alias("last_seq"), F.lit(HISTORY_BATCH).alias("batch")
    )
    aside = sales.where("reason is not null").drop("batch")
    aside.write.format(store.format).options(**store.options).save(f"{store.root.rstrip('/')}/quarantine/{store.new_attempt()}")
    sound = sales.where("reason is null").drop("reason")
    store.copy_to(store, {"properties": repaired, "transactions": sound, "counters": caught_up})
    n_sales = sound.groupBy("PropertyID").agg(F.count(F.lit(1)).alias("n_sales"))
    report = repaired.join(n_sales, "PropertyID", "left")
    return report.select(*S.PROPERTY_COLUMNS, "n_merged", F.coalesce("n_sales", F.lit(0)).alias("n_sales"))


def store_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored tables and return one row for each address."""
    return repair_store(seeded_store(spark, folder, "store_repair"))
