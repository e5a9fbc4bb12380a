"""The two-step monthly load and the keyed-record operators around it.

Step one (``stage_monthly``) parses, filters and keys a batch and stages it as
JSON lines of ``{key, value{...}}`` plus the batch's postcode list.  Step two
(``load_from_staged``) reads staged rows back, rejects rows that do not split
into a clean key, and runs the monthly load on the rest.

A one-step load needs neither the staged files nor the postcode list: a join
does what the exported list did.  The staged format stays for jobs that hand
batches between systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook import schema as S
from landbook.functions.address import (
    KEY,
    has_usable_outcode,
    key_string,
    text,
    with_property_key,
    with_stored_key,
)
from landbook.plans.loads import (
    DISTRICT,
    seeded_store,
    load_batches,
    loaded_transactions,
)
from landbook.session import run_dir
from landbook.sources import tables
from landbook.sources.store import PropertyStore

STAGED_BATCH = "staged"

_VALUE_FROM_SALE = [
    ("Tran_uid", "transaction_id"),
    ("Price", "price"),
    ("Date_tran", "date_of_transfer"),
    ("Postcode", "postcode"),
    ("PType", "property_type"),
    ("Old_New", "old_new"),
    ("Duration", "duration"),
    ("Town_City", "town_city"),
    ("District", "district"),
    ("County", "county"),
    ("PPD_cat", "ppd_category_type"),
    ("Record_stat", "record_status"),
]


def keyed_envelope(monthly: DataFrame, district: str | None = DISTRICT) -> DataFrame:
    """Monthly rows as (batch_month, key, value{...}); no row is dropped."""
    df = monthly
    if district is not None:
        df = df.where(F.col("district") == F.lit(district))
    df = with_property_key(df)
    value = F.struct(*[F.col(src).alias(dst) for dst, src in _VALUE_FROM_SALE])
    return df.select("batch_month", key_string(*KEY).alias("key"), value.alias("value"))


def stage_monthly(monthly: DataFrame, root: str, district: str | None = DISTRICT) -> None:
    """Write staged JSON lines and postcode text files, one folder per batch."""
    staged = keyed_envelope(monthly, district)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_month")
        .json(f"{root}/staged")
    )
    (
        staged.select(F.col("value.Postcode").alias("postcode"), "batch_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_month")
        .text(f"{root}/postcodes")
    )


def read_staged(spark: SparkSession, path: str, with_batch_month: bool = False) -> DataFrame:
    """Read staged JSON lines back with their declared schema."""
    schema = S.STAGED
    if with_batch_month:
        schema = S.StructType(S.STAGED.fields + [S.StructField("batch_month", S.StringType(), True)])
    return spark.read.schema(schema).json(path)


def read_batch_postcodes(spark: SparkSession, path: str) -> DataFrame:
    """The exported postcode lists, one row per line, with their batch."""
    return (
        spark.read.schema("value string, batch_month string")
        .text(path)
        .withColumnRenamed("value", "postcode")
    )


def split_key(key: str = "key") -> dict[str, F.Column]:
    """Number of comma-separated parts and, for five, the parts themselves."""
    pieces = F.split(F.col(key), ",", -1)
    n = F.size(pieces)
    cols = {"parts": n.cast("int")}
    for i, name in enumerate(KEY):
        cols[name] = F.when(n == 5, F.get(pieces, i))
    return cols


def staged_sales_frame(staged: DataFrame, batch: str = STAGED_BATCH) -> tuple[DataFrame, DataFrame]:
    """Turn staged rows into the load's sales frame and a rejected-rows frame.

    Rejected: value is NULL ('null_value') or the key does not split into
    exactly five parts ('bad_key').
    """
    parsed = staged.withColumns(split_key())
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(
        F.col("parts") != 5, F.lit("bad_key")
    )
    parsed = parsed.withColumn("reason", reason)
    rejected = parsed.where(F.col("reason").isNotNull()).select("key", "value", "reason")
    kept = parsed.where(F.col("reason").isNull())
    v = {dst: F.col(f"value.{dst}") for dst, _ in _VALUE_FROM_SALE}
    sales = kept.select(
        *KEY,
        v["Tran_uid"].alias("transaction_id"),
        v["Price"].alias("price"),
        text(v["Date_tran"]).alias("date_of_transfer"),
        text(v["Postcode"]).alias("postcode"),
        text(v["PType"]).alias("property_type"),
        text(v["Old_New"]).alias("old_new"),
        text(v["Duration"]).alias("duration"),
        text(v["Town_City"]).alias("town_city"),
        text(v["District"]).alias("district"),
        text(v["County"]).alias("county"),
        text(v["PPD_cat"]).alias("ppd_category_type"),
        text(v["Record_stat"]).alias("record_status"),
        F.lit(batch).alias("batch"),
    )
    return sales, rejected


def load_from_staged(
    staged: DataFrame, store: PropertyStore, root: str, drop_short_outcode: bool = True
) -> DataFrame:
    """Second step of the two-step load; returns the loaded transactions.

    Rejected staged rows are written with their reason under ``root``.
    """
    sales, rejected = staged_sales_frame(staged)
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    if drop_short_outcode:
        sales = sales.where(has_usable_outcode())
    load_batches(store, sales, batches=[STAGED_BATCH])
    return loaded_transactions(store, batch_month=False)


# -- jobs over a folder of input tables ---------------------------------------


def monthly_stage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each monthly batch of the district; returns the staged rows."""
    root = run_dir(spark, "monthly_stage")
    stage_monthly(tables.pp_monthly(spark, folder), root)
    staged = read_staged(spark, f"{root}/staged", with_batch_month=True)
    return staged.select("batch_month", "key", "value.*")


def monthly_from_staged_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged rows as one batch against the stored state."""
    store = seeded_store(spark, folder, "monthly_from_staged")
    return load_from_staged(tables.staged_sales(spark, folder), store, store.root)


def split_property_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five parts of every staged key, NULL when it does not split in five."""
    staged = tables.staged_sales(spark, folder)
    return staged.select("key", F.col("value.Tran_uid").alias("tran_uid")).withColumns(
        split_key()
    ).select("key", "tran_uid", "parts", *KEY)


def batch_postcodes(monthly: DataFrame, district: str | None = DISTRICT) -> DataFrame:
    """Rows of each batch: (batch_month, postcode) with NULL as ''."""
    df = monthly if district is None else monthly.where(F.col("district") == F.lit(district))
    return df.select("batch_month", text("postcode").alias("postcode"))


def batch_postcodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count of rows per batch and postcode, after exporting the lists as text."""
    root = run_dir(spark, "batch_postcodes")
    (
        batch_postcodes(tables.pp_monthly(spark, folder))
        .write.mode("overwrite")
        .partitionBy("batch_month")
        .text(f"{root}/postcodes")
    )
    exported = read_batch_postcodes(spark, f"{root}/postcodes")
    return exported.groupBy("batch_month", "postcode").agg(F.count(F.lit(1)).alias("n_rows"))


def store_properties_in_batch_postcodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored properties whose exact postcode occurs in a batch of the district."""
    pcs = (
        batch_postcodes(tables.pp_monthly(spark, folder))
        .where(F.col("postcode") != "")
        .distinct()
    )
    stored = tables.property_store(spark, folder).select("PropertyID", "Postcode")
    return (
        stored.join(pcs, stored["Postcode"] == pcs["postcode"], "inner")
        .select("batch_month", "PropertyID", stored["Postcode"])
        .distinct()
    )


def cogroup_batch_with_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, how many monthly sales and which stored IDs it has."""
    monthly = with_property_key(
        tables.pp_monthly(spark, folder).where(F.col("district") == F.lit(DISTRICT))
    )
    sales = monthly.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_sales"))
    stored = (
        with_stored_key(tables.property_store(spark, folder))
        .groupBy(*KEY)
        .agg(F.array_sort(F.collect_set("PropertyID")).alias("stored_ids"))
    )
    return sales.join(stored, KEY, "full_outer").select(
        *KEY,
        F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"),
        F.coalesce("stored_ids", F.array().cast("array<string>")).alias("stored_ids"),
    )


def split_mixed_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route a mixed property/transaction collection by which fields are set."""
    root = run_dir(spark, "split_mixed_records")
    props = tables.property_store(spark, folder)
    trans = tables.transaction_store(spark, folder)
    mixed = props.unionByName(trans, allowMissingColumns=True)
    is_tx = F.col("Tran_uid").isNotNull()
    mixed.where(is_tx).select(*S.TRANSACTION_COLUMNS).write.mode("overwrite").parquet(f"{root}/transactions")
    mixed.where(~is_tx).select(*S.PROPERTY_COLUMNS).write.mode("overwrite").parquet(f"{root}/properties")
    return mixed.select(
        F.when(is_tx, F.lit("transaction")).otherwise(F.lit("property")).alias("kind"),
        "PropertyID",
        "Tran_uid",
    )

