"""Per-property histories built from the sales of each address key.

Sales are keyed exactly as the loads key them.  Consecutive sales of a key
come from ``consecutive_pairs``, which reads each with the one before it from
sorted slices, so no property's history has to fit in a single task.  Array outputs (a property's sales, postcodes, spellings) hold
one property's values, which stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.functions.address import KEY, recency, text, with_property_key
from landbook.functions.stats import day_of, exact_median
from landbook.operators.numbering import number_within
from landbook.operators.pairs import consecutive_pairs
from landbook.plans.prices import distinct_sales
from landbook.sources import tables

ORDER = ["date_of_transfer", "transaction_id"]


ADDRESS = ["paon", "saon", "street", "locality", "postcode", "date_of_transfer"]


def keyed_sales(spark: SparkSession, folder: str, *extra: str, distinct: bool = True) -> DataFrame:
    """Sales with their address key and ``extra`` columns, copies once."""
    pp = tables.price_paid(spark, folder)
    pp = distinct_sales(pp, *ADDRESS, *extra) if distinct else pp
    return with_property_key(pp)


def sale_pairs(sales: DataFrame, carry: list[str]) -> DataFrame:
    """Consecutive sales of each key with calendar days between them."""
    pairs = consecutive_pairs(sales, KEY, ORDER, carry)
    return pairs.withColumn(
        "days_between",
        F.datediff(day_of("date_of_transfer"), day_of("prev_date_of_transfer")).cast("int"),
    )


def repeat_sales_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every consecutive pair of sales of a property, with time and price ratio."""
    pairs = sale_pairs(keyed_sales(spark, folder, "price"), ["price"])
    return pairs.select(
        *KEY,
        "prev_transaction_id",
        F.col("prev_date_of_transfer").alias("prev_date"),
        "prev_price",
        "transaction_id",
        "date_of_transfer",
        "price",
        "days_between",
        (F.col("price") / F.col("prev_price")).alias("price_ratio"),
    )


def flip_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resales within 365 days at a gain of at least twenty percent."""
    pairs = sale_pairs(keyed_sales(spark, folder, "price"), ["price"])
    flips = pairs.where((F.col("days_between") <= 365) & (F.col("price") >= F.col("prev_price") * 1.2))
    return flips.select(
        *KEY,
        "prev_transaction_id",
        "transaction_id",
        F.col("prev_date_of_transfer").alias("prev_date"),
        "date_of_transfer",
        "prev_price",
        "price",
        "days_between",
        (F.col("price") / F.col("prev_price") - 1).alias("gain"),
    )


def holding_period_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive sales, by the later sale's property type."""
    pairs = sale_pairs(keyed_sales(spark, folder, "property_type"), ["property_type"])
    med = exact_median(pairs, ["property_type"], "days_between", "median_days")
    avg = pairs.groupBy("property_type").agg(F.avg("days_between").alias("avg_days"))
    return med.join(avg, "property_type").select(
        "property_type", F.col("n").alias("n_pairs"), "median_days", "avg_days"
    )


def property_sale_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """All sales of each property in date order."""
    sales = keyed_sales(spark, folder, "price")
    sale = F.struct("date_of_transfer", "transaction_id", "price")
    return sales.groupBy(*KEY).agg(
        F.count_distinct("transaction_id").alias("n_sales"),
        F.min("date_of_transfer").alias("first_date"),
        F.max("date_of_transfer").alias("last_date"),
        F.array_sort(F.collect_set(sale)).alias("sales"),
    )


def latest_sale_per_property_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent sale of every property."""
    sales = keyed_sales(spark, folder, "price", "property_type")
    latest = F.max_by(
        F.struct("transaction_id", "date_of_transfer", "price", "postcode", "property_type"), recency()
    )
    return sales.groupBy(*KEY).agg(
        F.count_distinct("transaction_id").alias("n_sales"), latest.alias("l")
    ).select(*KEY, "n_sales", "l.*")


def property_type_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Properties whose sales disagree on the property type."""
    sales = keyed_sales(spark, folder, "property_type")
    g = sales.groupBy(*KEY).agg(
        F.array_sort(F.collect_set("property_type")).alias("types"),
        F.count_distinct("transaction_id").alias("n_sales"),
        F.max_by("property_type", recency()).alias("latest_type"),
    )
    return g.where(F.size("types") > 1)


def address_spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose raw address was written in more than one way."""
    pp = tables.price_paid(spark, folder)
    raw = F.concat_ws("|", text("paon"), text("saon"), text("street"), text("locality"))
    sales = with_property_key(pp.withColumn("variant", raw))
    g = sales.groupBy(*KEY).agg(
        F.array_sort(F.collect_set("variant")).alias("variants"),
        F.count_distinct("transaction_id").alias("n_sales"),
    )
    return g.where(F.size("variants") >= 2).select(
        *KEY, F.size("variants").cast("long").alias("n_variants"), "variants", "n_sales"
    )


def postcode_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys seen under several full postcodes, in order of first appearance."""
    sales = keyed_sales(spark, folder, distinct=False).where(F.col("postcode") != "")
    per_pc = sales.groupBy(*KEY, "postcode").agg(
        F.min(F.struct("date_of_transfer", "transaction_id")).alias("first"),
        F.max(F.struct("date_of_transfer", "transaction_id")).alias("last"),
    )
    g = per_pc.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("first", "postcode"))).alias("ordered"),
        F.max_by("postcode", "last").alias("latest_postcode"),
    )
    g = g.where(F.size("ordered") >= 2)
    return g.select(
        *KEY,
        F.size("ordered").cast("long").alias("n_postcodes"),
        F.transform("ordered", lambda s: s["postcode"]).alias("postcodes"),
        F.col("ordered")[0]["postcode"].alias("first_postcode"),
        "latest_postcode",
    )


def property_postcode_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Postcode versions of each property: a new one whenever it changes.

    Sales are numbered per key; a sale starts a version when its postcode
    differs from the previous sale's.  Version starts are numbered again and
    joined to the next start for valid_to and the sale count, so no step
    needs all sales of a key in one task.
    """
    sales = keyed_sales(spark, folder).where(F.col("postcode") != "")
    numbered = number_within(sales.select(*KEY, *ORDER, "postcode"), KEY, ORDER, "rn")
    prev = numbered.select(*KEY, (F.col("rn") + 1).alias("rn"), F.col("postcode").alias("prev_pc"))
    starts = (
        numbered.join(prev, [*KEY, "rn"], "left")
        .where(F.col("prev_pc").isNull() | (F.col("prev_pc") != F.col("postcode")))
        .select(*KEY, "rn", "postcode", F.substring("date_of_transfer", 1, 10).alias("valid_from"))
    )
    totals = numbered.groupBy(*KEY).agg(F.max("rn").alias("n_total"))
    versions = number_within(starts, KEY, ["rn"], "v")
    nxt = versions.select(
        *KEY,
        (F.col("v") - 1).alias("v"),
        F.col("rn").alias("next_rn"),
        F.col("valid_from").alias("valid_to"),
    )
    return (
        versions.join(nxt, [*KEY, "v"], "left")
        .join(totals, KEY)
        .select(
            *KEY,
            "postcode",
            "valid_from",
            "valid_to",
            (F.coalesce("next_rn", F.col("n_total") + 1) - F.col("rn")).cast("long").alias("n_sales"),
        )
    )

