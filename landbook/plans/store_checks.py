"""Jobs that check, repair and enrich the stored property state.

The property store is the dimension every load matches against, so its
rules matter: one ID per address key, one key per ID, IDs that carry their
outward code, and counters at or above every issued number.  These jobs find
rows that break those rules, repair counters, join the stores, and refresh
stored attributes from the latest monthly sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook import schema as S
from landbook.functions.address import (
    KEY,
    has_usable_outcode,
    id_number,
    id_outcode,
    id_rank,
    outward_code,
    recency,
    with_property_key,
    with_stored_key,
)
from landbook.session import run_dir
from landbook.sources import tables


def duplicate_store_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored keys held by several IDs, and the ID a load must use."""
    stored = with_stored_key(tables.property_store(spark, folder)).select(*KEY, "PropertyID").distinct()
    g = stored.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct(id_number("PropertyID").alias("n"), F.col("PropertyID").alias("id")))).alias("ranked"),
        F.max_by("PropertyID", id_rank("PropertyID")).alias("chosen_id"),
    )
    g = g.where(F.size("ranked") >= 2)
    return g.select(
        *KEY,
        F.size("ranked").cast("long").alias("n_ids"),
        F.transform("ranked", lambda r: r["id"]).alias("ids"),
        "chosen_id",
    )


def rebuild_counters(properties: DataFrame, counters: DataFrame) -> DataFrame:
    """Counters raised to at least every stored number of their code."""
    stored = properties.select(
        id_outcode("PropertyID").alias("outcode"), id_number("PropertyID").alias("n")
    ).groupBy("outcode").agg(F.max("n").alias("stored_max"))
    c = counters.select("outcode", F.col("last_seq").alias("counter"))
    j = c.join(stored, "outcode", "full_outer")
    return j.select(
        "outcode",
        "counter",
        "stored_max",
        F.greatest("counter", "stored_max").alias("last_seq_new"),
        (F.col("counter").isNull() | (F.col("counter") < F.col("stored_max"))).alias("drift"),
    )


def rebuild_counters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the counters so no stored number can be issued again."""
    repaired = rebuild_counters(tables.property_store(spark, folder), tables.id_counters(spark, folder))
    root = run_dir(spark, "rebuild_counters")
    repaired.write.mode("overwrite").parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    report.select("outcode", F.col("last_seq_new").alias("last_seq")).where(
        F.col("outcode").isNotNull()
    ).write.mode("overwrite").parquet(f"{root}/counters")
    return report


def store_integrity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored properties breaking a store rule, one row per ID and issue."""
    ps = tables.property_store(spark, folder)
    key = F.struct(*KEY)
    rows = ps.groupBy(*S.PROPERTY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    rows = with_stored_key(rows)
    per_id = rows.groupBy("PropertyID").agg(
        F.sum("copies").alias("n_rows"),
        F.max("copies").alias("max_copies"),
        F.count_distinct(key).alias("n_keys"),
        F.max(
            F.when(
                F.coalesce(id_outcode("PropertyID"), F.lit("\u0000")) != outward_code("Postcode"), 1
            ).otherwise(0)
        ).alias("outcode_mismatch"),
    )
    ids_per_key = rows.select(*KEY, "PropertyID").distinct().groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("ids_on_key")
    )
    shared_key = (
        rows.select(*KEY, "PropertyID").distinct().join(ids_per_key, KEY)
        .where(F.col("ids_on_key") > 1)
        .select("PropertyID").distinct().withColumn("key_shared", F.lit(True))
    )
    flags = per_id.join(shared_key, "PropertyID", "left")
    malformed = ~F.col("PropertyID").rlike(r"(?s)\A.*-[0-9]{4,}\z")
    issues = F.array(
        F.when(F.col("max_copies") > 1, F.lit("repeated_row")),
        F.when(F.col("n_keys") > 1, F.lit("id_on_several_keys")),
        F.when(F.col("key_shared"), F.lit("key_with_several_ids")),
        F.when(F.col("outcode_mismatch") == 1, F.lit("id_outcode_mismatch")),
        F.when(malformed, F.lit("malformed_id")),
    )
    return flags.select("PropertyID", "n_rows", F.explode(issues).alias("issue")).where(
        F.col("issue").isNotNull()
    ).select("PropertyID", "issue", "n_rows")


def orphan_store_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions whose PropertyID is not in the property store."""
    ts = tables.transaction_store(spark, folder).dropDuplicates()
    ids = tables.property_store(spark, folder).select("PropertyID")
    return ts.join(ids, "PropertyID", "left_anti").select(*S.TRANSACTION_COLUMNS)


def store_sales_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions with their property's address; orphans flagged."""
    ts = tables.transaction_store(spark, folder).dropDuplicates()
    ps = tables.property_store(spark, folder).dropDuplicates()
    attrs = [c for c in S.PROPERTY_COLUMNS if c != "PropertyID"]
    per_id = ps.groupBy("PropertyID").agg(
        F.count(F.lit(1)).alias("n_property_rows"),
        F.first(F.struct(*attrs)).alias("a"),
    )
    j = ts.join(per_id, "PropertyID", "left")
    one = F.col("n_property_rows") == 1
    return j.select(
        *S.TRANSACTION_COLUMNS,
        F.coalesce("n_property_rows", F.lit(0)).cast("long").alias("n_property_rows"),
        *[F.when(one, F.col(f"a.{c}")).alias(c) for c in attrs],
    )


def refresh_property_attributes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored properties updated from their latest add/change monthly sale."""
    ps = tables.property_store(spark, folder).dropDuplicates()
    monthly = with_property_key(
        tables.pp_monthly(spark, folder).where(F.col("record_status").isin("A", "C"))
    ).where(has_usable_outcode())
    latest = monthly.groupBy(*KEY).agg(
        F.max_by(F.struct("postcode", "town_city", "district", "county"), recency()).alias("new")
    )
    # Stored address parts are returned unchanged (NULL stays NULL); the key
    # columns are added beside them under different names first.
    kept = ps.select(*[F.col(c).alias(f"stored_{c}") for c in S.PROPERTY_COLUMNS])
    keyed = kept.select(
        "*",
        *[
            F.coalesce(F.col(f"stored_{c}"), F.lit("")).alias(k)
            for c, k in [("PAON", "paon"), ("SAON", "saon"), ("Street", "street"), ("Locality", "locality")]
        ],
        outward_code("stored_Postcode").alias("outcode"),
    )
    j = keyed.join(latest, KEY, "left")
    upd = F.col("new").isNotNull()

    def pick(new: str, old: str) -> F.Column:
        return F.when(upd, F.col(f"new.{new}")).otherwise(F.col(f"stored_{old}")).alias(old)

    out = j.select(
        F.col("stored_PropertyID").alias("PropertyID"),
        pick("postcode", "Postcode"),
        *[F.col(f"stored_{c}").alias(c) for c in ["PAON", "SAON", "Street", "Locality"]],
        pick("town_city", "TownCity"),
        pick("district", "District"),
        pick("county", "County"),
        upd.alias("updated"),
    )
    root = run_dir(spark, "refresh_property_attributes")
    out.write.mode("overwrite").parquet(f"{root}/properties")
    return spark.read.parquet(f"{root}/properties")
