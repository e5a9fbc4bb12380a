"""Typed readers for the input tables.

Every reader takes the folder that holds the tables and applies an explicit
schema, so Parquet column pruning and filter pushdown reach the scan and a
changed file layout fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landbook import schema as S

_SCHEMAS: dict[str, StructType] = {
    "price_paid": S.PRICE_PAID,
    "pp_monthly": S.PP_MONTHLY,
    "pp_lines": S.PP_LINES,
    "staged_sales": S.STAGED,
    "property_store": S.PROPERTIES,
    "transaction_store": S.TRANSACTIONS,
    "id_counters": S.COUNTERS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(folder, name))


def price_paid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_paid")


def pp_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pp_monthly")


def pp_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pp_lines")


def staged_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_sales")


def property_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "property_store")


def transaction_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transaction_store")


def id_counters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "id_counters")


def monthly_feed_glob(folder: str) -> str:
    """File pattern of the monthly feed in ``folder`` for streaming reads.

    A streaming file source needs a folder or a pattern rather than a single
    file; every file named ``pp_monthly*.parquet`` is one delivery.
    """
    return f"{folder.rstrip('/')}/pp_monthly*.parquet"
