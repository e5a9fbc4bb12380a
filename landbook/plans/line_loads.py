"""From delivered lines of text to the property store.

Files named ``pp-monthly-yyyy-MM...`` are the batch of that month; all others
together are the history.  Every run parses the lines it is given, sets the
malformed ones aside and loads the rest into the store named by its root
folder, where the next run finds the state it continues from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.plans.loads import LoadOptions, historical_load, loaded_transactions, monthly_load
from landbook.plans.quality import ingest_lines
from landbook.session import run_dir
from landbook.sources import tables
from landbook.sources.store import HISTORY_BATCH, PropertyStore


def file_month() -> Column:
    """Month of a monthly file, by its name; NULL for the files of the history."""
    month = F.regexp_extract("source_file", r"^pp-monthly-([0-9]{4}-[0-9]{2})", 1)
    return F.when(month != "", month)


def _parsed(lines: DataFrame, root: str) -> DataFrame:
    """The valid records of ``lines``; malformed lines are kept beside them, with their reason."""
    return ingest_lines(lines, f"{root}/intake/{uuid.uuid4().hex}")


def load_history_lines(spark: SparkSession, lines: DataFrame, root: str, opts: LoadOptions | None = None) -> PropertyStore:
    """Load the history among ``lines`` into a new store at ``root``."""
    return historical_load(spark, _parsed(lines.where(file_month().isNull()), root), root, opts)


def load_month_lines(
    spark: SparkSession, lines: DataFrame, root: str, opts: LoadOptions | None = None, rerun_from: str | None = None
) -> list[str]:
    """Add the monthly files among ``lines`` to the store at ``root``; returns the months loaded."""
    monthly = _parsed(lines.where(file_month().isNotNull()), root).withColumn("batch_month", file_month())
    return monthly_load(PropertyStore(spark, root), monthly, opts, rerun_from)


def load_from_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The district's sales from all delivered files: history first, then a run for each month."""
    lines, root = tables.pp_lines(spark, folder), run_dir(spark, "load_from_lines")
    load_history_lines(spark, lines, root)
    months = lines.select(file_month().alias("month")).distinct().where("month is not null")
    for month in sorted(r["month"] for r in months.collect()):
        load_month_lines(spark, lines.where(file_month() == month), root)
    loaded = loaded_transactions(PropertyStore(spark, root))
    return loaded.withColumn("batch_month", F.nullif("batch_month", F.lit(HISTORY_BATCH)))
