"""Price statistics over the sale history.

Every job counts repeated rows once (``distinct_sales``) and groups by
district, outward code, street or time.  Groups are small next to the data
and aggregate with map-side combining; exact medians go through per-value
counts (``exact_median``); joins back to the sales meet a table of one row
per group, which adaptive execution broadcasts when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landbook.functions.address import outward_code, without_commas
from landbook.functions.stats import exact_median, month_index, month_of, month_text, year_of
from landbook.operators.topk import top_k_within
from landbook.sources import tables


def distinct_sales(df: DataFrame, *cols: str) -> DataFrame:
    """Each distinct sale once, carrying only ``cols`` (all columns if none).

    The history promises that rows with equal transaction ids are copies, so
    a distinct over the transaction id and the needed columns keeps exactly
    one row per distinct record while shuffling only those columns, instead
    of every column of the table.
    """
    if not cols:
        return df.dropDuplicates()
    keep = ["transaction_id", *[c for c in cols if c != "transaction_id"]]
    return df.select(*keep).distinct()


def standard_sales(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Distinct standard-price (category A) sales with ``cols``.

    The category filter runs before the distinct (copies agree on it), so it
    is pushed to the Parquet scan.
    """
    pp = tables.price_paid(spark, folder).where(F.col("ppd_category_type") == "A")
    return distinct_sales(pp, *cols)


def median_price_by_district_month(sales: DataFrame) -> DataFrame:
    df = sales.withColumn("month", month_of())
    return exact_median(df, ["district", "month"], "price", "median_price").select(
        "district", "month", F.col("n").alias("n_sales"), "median_price"
    )


def median_price_by_district_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median price per district and month, category A sales."""
    return median_price_by_district_month(standard_sales(spark, folder, "district", "date_of_transfer", "price"))


def price_to_district_median_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each category A sale's price over its district-month median."""
    sales = standard_sales(spark, folder, "district", "date_of_transfer", "price").withColumn("month", month_of())
    medians = exact_median(sales, ["district", "month"], "price", "district_month_median").drop("n")
    return sales.join(medians, ["district", "month"]).select(
        "transaction_id",
        "district",
        "month",
        "price",
        "district_month_median",
        (F.col("price") / F.col("district_month_median")).alias("ratio"),
    )


def rolling_12m_median_by_district_job(spark: SparkSession, folder: str) -> DataFrame:
    """Median over each month and the eleven before it, per district.

    Prices are first counted per (district, month, price); each count is then
    copied to the twelve months whose window contains it, restricted to
    months in which the district sold something.  The copy multiplies the
    counted rows, not the sales, by twelve.
    """
    sales = standard_sales(spark, folder, "district", "date_of_transfer", "price").withColumn(
        "m", month_index(month_of())
    )
    counted = sales.groupBy("district", "m", "price").agg(F.count(F.lit(1)).alias("freq"))
    targets = sales.select("district", F.col("m").alias("target")).distinct()
    spread = counted.withColumn("target", F.explode(F.sequence(F.col("m"), F.col("m") + 11)))
    windowed = spread.join(targets, ["district", "target"])
    return windowed.groupBy("district", "target").agg(
        F.sum("freq").alias("n_sales"),
        F.percentile(F.col("price"), F.lit(0.5), F.col("freq")).cast("double").alias("median_price"),
    ).select("district", month_text(F.col("target")).alias("month"), "n_sales", "median_price")


def street_price_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streets of each outward code ranked by median price, 2018-2022."""
    sales = standard_sales(spark, folder, "street", "postcode", "date_of_transfer", "price").where(
        year_of().between("2018", "2022")
    )
    sales = sales.select(
        without_commas("street").alias("street"),
        outward_code("postcode").alias("outcode"),
        "price",
    ).where(F.col("street") != "")
    med = exact_median(sales, ["outcode", "street"], "price", "median_price").where(F.col("n") >= 3)
    rank = F.dense_rank().over(Window.partitionBy("outcode").orderBy(F.desc("median_price")))
    return med.select(
        "outcode", "street", F.col("n").alias("n_sales"), "median_price", rank.cast("int").alias("rank")
    )


def yoy_price_change_by_district_job(spark: SparkSession, folder: str) -> DataFrame:
    """Average price per district and year against the year before."""
    yearly = (
        standard_sales(spark, folder, "district", "date_of_transfer", "price")
        .groupBy("district", year_of().alias("year"))
        .agg(F.count(F.lit(1)).alias("n_sales"), F.avg("price").alias("avg_price"))
    )
    prev = yearly.select(
        "district",
        F.format_string("%04d", F.col("year").cast("int") + 1).alias("year"),
        F.col("avg_price").alias("prev_avg_price"),
    )
    return yearly.join(prev, ["district", "year"], "left").select(
        "district",
        "year",
        "n_sales",
        "avg_price",
        "prev_avg_price",
        (F.col("avg_price") / F.col("prev_avg_price") - 1).alias("change"),
    )


def new_build_premium_job(spark: SparkSession, folder: str) -> DataFrame:
    """New-build against existing prices per district, year and type."""
    sales = standard_sales(spark, folder, "district", "date_of_transfer", "property_type", "old_new", "price")
    new, old = F.col("old_new") == "Y", F.col("old_new") == "N"
    g = sales.groupBy("district", year_of().alias("year"), "property_type").agg(
        F.count(F.when(new, 1)).alias("n_new"),
        F.count(F.when(old, 1)).alias("n_old"),
        F.avg(F.when(new, F.col("price"))).alias("avg_new"),
        F.avg(F.when(old, F.col("price"))).alias("avg_old"),
    )
    return g.where((F.col("n_new") > 0) & (F.col("n_old") > 0)).withColumn(
        "premium", F.col("avg_new") / F.col("avg_old") - 1
    )


def district_year_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count and price statistics per district, year and category."""
    pp = tables.price_paid(spark, folder)
    sales = distinct_sales(pp, "district", "date_of_transfer", "ppd_category_type", "price")
    return sales.groupBy("district", year_of().alias("year"), "ppd_category_type").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("price").alias("total_price"),
        (F.sum("price") / F.count(F.lit(1))).cast("double").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


# Price bands: label and lower bound (inclusive) in pounds, ascending.
PRICE_BANDS = [
    ("<100k", 0),
    ("100k-200k", 100_000),
    ("200k-300k", 200_000),
    ("300k-500k", 300_000),
    ("500k-1m", 500_000),
    (">=1m", 1_000_000),
]


def price_band(price: str = "price") -> F.Column:
    expr = F.lit(PRICE_BANDS[0][0])
    for label, lower in PRICE_BANDS[1:]:
        expr = F.when(F.col(price) >= lower, F.lit(label)).otherwise(expr)
    return expr


def price_band_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each district-year's category A sales in each price band."""
    sales = standard_sales(spark, folder, "district", "date_of_transfer", "price")
    counts = sales.groupBy("district", year_of().alias("year"), price_band().alias("band")).agg(
        F.count(F.lit(1)).alias("n_sales")
    )
    total = F.sum("n_sales").over(Window.partitionBy("district", "year"))
    return counts.withColumn("share", F.col("n_sales") / total)


def ppd_category_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of category B sales per district and year."""
    sales = distinct_sales(tables.price_paid(spark, folder), "district", "date_of_transfer", "ppd_category_type")
    g = sales.groupBy("district", year_of().alias("year")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count(F.when(F.col("ppd_category_type") == "B", 1)).alias("n_category_b"),
    )
    return g.withColumn("share_b", F.col("n_category_b") / F.col("n_sales"))


def leasehold_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of leasehold sales per district, year and property type."""
    sales = distinct_sales(tables.price_paid(spark, folder), "district", "date_of_transfer", "property_type", "duration")
    g = sales.groupBy("district", year_of().alias("year"), "property_type").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count(F.when(F.col("duration") == "L", 1)).alias("n_leasehold"),
    )
    return g.withColumn("share", F.col("n_leasehold") / F.col("n_sales"))


def sales_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count and value for every subset of district, type, new-build, tenure."""
    pp = tables.price_paid(spark, folder)
    sales = distinct_sales(pp, "district", "property_type", "old_new", "duration", "price")
    by = ["district", "property_type", "old_new", "duration"]
    # the cube copies each of its rows 16 times, so it gets one row for each full combination
    cells = sales.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("value"))
    return cells.cube(*by).agg(F.sum("n").alias("n_sales"), F.sum("value").alias("total_price"))


def price_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales priced below a quarter or above four times their group median."""
    sales = standard_sales(spark, folder, "postcode", "property_type", "date_of_transfer", "price").select(
        "transaction_id",
        outward_code("postcode").alias("outcode"),
        "property_type",
        year_of().alias("year"),
        "price",
    ).where(F.length("outcode") >= 2)
    groups = ["outcode", "property_type", "year"]
    med = exact_median(sales, groups, "price", "group_median").where(F.col("n") >= 5).drop("n")
    flagged = sales.join(med, groups).where(
        (F.col("price") < F.col("group_median") / 4) | (F.col("price") > F.col("group_median") * 4)
    )
    return flagged.select(
        "transaction_id", *groups, "price", "group_median", (F.col("price") / F.col("group_median")).alias("ratio")
    )


def top_streets_by_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten streets of each district with the most sales."""
    sales = distinct_sales(tables.price_paid(spark, folder), "district", "street", "postcode").select(
        "district", without_commas("street").alias("street"), outward_code("postcode").alias("outcode")
    ).where(F.col("street") != "")
    counts = sales.groupBy("district", "street", "outcode").agg(F.count(F.lit(1)).alias("n_sales"))
    order = [F.desc("n_sales"), F.col("street"), F.col("outcode")]
    top = top_k_within(counts, ["district"], order, 10, ["street", "outcode"])
    return top.select("district", "rank", "street", "outcode", "n_sales")


# -- approximate statistics for national-scale dashboards --------------------


def approx_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price deciles and quartiles per district and year from a sketch.

    ``percentile_approx`` keeps a bounded quantile summary per group; with
    accuracy 10000 the rank error is at most n/10000.
    """
    sales = standard_sales(spark, folder, "district", "date_of_transfer", "price")
    qs = F.percentile_approx("price", [0.10, 0.25, 0.50, 0.75, 0.90], 10000)
    g = sales.groupBy("district", year_of().alias("year")).agg(
        F.count(F.lit(1)).alias("n_sales"), qs.alias("q")
    )
    return g.select(
        "district",
        "year",
        "n_sales",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p10", "p25", "p50", "p75", "p90"])],
    )


def approx_median_by_outcode_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median price per outward code and month."""
    sales = standard_sales(spark, folder, "postcode", "date_of_transfer", "price")
    return sales.groupBy(outward_code("postcode").alias("outcode"), month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.percentile_approx("price", 0.5, 10000).alias("approx_median"),
    )


def approx_top_streets_job(spark: SparkSession, folder: str, tracked: int = 10_000) -> DataFrame:
    """Ten busiest streets per district from a frequent-items sketch.

    Each task keeps a sketch of at most ``tracked`` streets for each district,
    and sketches are merged, so memory does not grow with the number of
    streets.  Counts are off by at most about 3.5 / ``tracked`` of a district's sales.
    """
    sales = distinct_sales(tables.price_paid(spark, folder), "district", "street", "postcode").select(
        "district", without_commas("street").alias("street"), outward_code("postcode").alias("outcode")
    ).where(F.col("street") != "")
    # commas were removed from the street, so the first one ends it
    place = F.concat_ws(",", "street", F.coalesce("outcode", F.lit("")))
    top = sales.select("district", place.alias("place")).groupBy("district").agg(
        F.call_function("approx_top_k", F.col("place"), F.lit(10), F.lit(tracked)).alias("top")
    )
    return top.select("district", F.inline("top").alias("place", "n")).select(
        "district",
        F.substring_index("place", ",", 1).alias("street"),
        F.expr("substr(place, instr(place, ',') + 1)").alias("outcode"),
        F.col("n").alias("n_sales_est"),
    )


def approx_distinct_properties_job(spark: SparkSession, folder: str, log_size: int = 14) -> DataFrame:
    """Distinct property keys per outward code from a theta sketch of their fingerprints.

    A sketch holds up to 2 ** ``log_size`` fingerprints and is exact until it
    is full; beyond, its standard error is 2 ** (-``log_size`` / 2), 0.8 % by
    default.  Tasks send one sketch for each outward code, not their keys.
    """
    pp = tables.price_paid(spark, folder)
    outcode = outward_code("postcode")
    fp = F.xxhash64(
        without_commas("paon"), without_commas("saon"), without_commas("street"), without_commas("locality"), outcode
    )
    keys = pp.select(outcode.alias("outcode"), fp.alias("fp")).groupBy("outcode")
    return keys.agg(F.theta_sketch_estimate(F.theta_sketch_agg("fp", log_size)).alias("approx_properties"))


def stratified_sample_by_district_job(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct sale kept with probability ``fraction``, in every district.

    The draw is a hash of the transaction id and the seed, so it is the same
    on every run and does not depend on partitioning; copies share their id
    and so their draw, which lets the sample be taken before the distinct.
    """
    u = F.pmod(F.xxhash64(F.col("transaction_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return distinct_sales(tables.price_paid(spark, folder).where(u < fraction))

