"""Address-matching jobs: keys that probably name the same property.

The load's key is strict on purpose; these jobs list the near misses for
review.  Linked keys are grouped with connected components over star edges;
single-character spelling differences are found from deletion
neighbourhoods.  Neither compares all pairs within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.functions.address import KEY, has_usable_outcode, with_property_key
from landbook.operators.components import connected_components
from landbook.operators.edits import one_edit_pairs
from landbook.sources import tables


def address_components(sales: DataFrame) -> DataFrame:
    """Keys linked through a shared (paon, saon, full postcode), closed transitively."""
    key = F.struct(*[F.col(c) for c in KEY])
    links = sales.where(F.col("postcode") != "").select("paon", "saon", "postcode", key.alias("k")).distinct()
    hubs = links.groupBy("paon", "saon", "postcode").agg(F.min("k").alias("hub"))
    edges = links.join(hubs, ["paon", "saon", "postcode"]).select(F.col("k").alias("src"), F.col("hub").alias("dst"))
    edges = edges.where("src != dst")  # most keys link to no other
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    lab = F.col("label")
    return (
        labels.join(sizes, "label")
        .where(F.col("component_size") >= 2)
        .select(
            *[F.col("node")[c].alias(c) for c in KEY],
            F.concat_ws("|", *[lab[c] for c in KEY]).alias("component_id"),
            "component_size",
        )
    )


def address_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of address keys that share primary name, secondary name and postcode."""
    return address_components(with_property_key(tables.price_paid(spark, folder)))


def near_duplicate_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on one street whose primary names differ by a single edit."""
    sales = with_property_key(tables.price_paid(spark, folder)).where(has_usable_outcode())
    group = ["outcode", "street", "saon", "locality"]
    counts = sales.groupBy(*KEY).agg(F.count_distinct("transaction_id").alias("n"))
    pairs = one_edit_pairs(counts.select(*group, "paon"), group, "paon")
    ca = counts.select(*group, F.col("paon").alias("paon_a"), F.col("n").alias("n_sales_a"))
    cb = counts.select(*group, F.col("paon").alias("paon_b"), F.col("n").alias("n_sales_b"))
    return (
        pairs.withColumnRenamed("name_a", "paon_a")
        .withColumnRenamed("name_b", "paon_b")
        .join(ca, [*group, "paon_a"])
        .join(cb, [*group, "paon_b"])
        .select("outcode", "street", "saon", "locality", "paon_a", "paon_b", "n_sales_a", "n_sales_b")
    )
