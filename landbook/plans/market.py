"""Market indices from repeat sales.

Consecutive sales of a property in different years form pairs; a
least-squares fit over all pairs gives a log price level per year.  The
national index is fixed at 1995; the district index is fixed in each
district's earliest pair year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.functions.address import has_usable_outcode, with_property_key
from landbook.functions.stats import year_of
from landbook.operators.least_squares import repeat_sales_index
from landbook.plans.histories import sale_pairs
from landbook.plans.prices import standard_sales

BASE_YEAR = "1995"


def index_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive category A sales (price at least 10000) in different years."""
    cols = ["paon", "saon", "street", "locality", "postcode", "date_of_transfer", "district", "price"]
    sales = with_property_key(standard_sales(spark, folder, *cols).where(F.col("price") >= 10000)).where(
        has_usable_outcode()
    )
    pairs = sale_pairs(sales, ["price", "district"])
    return pairs.select(
        "district",
        year_of("prev_date_of_transfer").alias("y1"),
        year_of("date_of_transfer").alias("y2"),
        F.log(F.col("price") / F.col("prev_price")).alias("log_ratio"),
    ).where(F.col("y1") != F.col("y2"))


def repeat_sales_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """National annual index from all repeat-sale pairs, 1995 = 100."""
    pairs = index_pairs(spark, folder).withColumn("scope", F.lit("all"))
    return repeat_sales_index(pairs, "scope", BASE_YEAR).select("year", "index", "n_pairs")


def district_repeat_sales_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Annual index per district (pairs belong to the later sale's district)."""
    pairs = index_pairs(spark, folder)
    return repeat_sales_index(pairs, "district").select(
        F.col("scope").alias("district"), "year", "index", "n_pairs"
    )
