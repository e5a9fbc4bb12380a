"""Exact statistics that stay distributed.

``exact_median`` first counts each distinct value per group (a partial,
map-side-combined aggregate), then takes the weighted 50th percentile per
group.  The second aggregate keeps a map of distinct values, so its memory
grows with the number of distinct prices in a group, not with its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group_cols: list[str], value: str, out: str = "median") -> DataFrame:
    """Median of ``value`` per group: the middle value, or the mean of the two.

    Returns the group columns, ``n`` (row count) and ``out``.
    """
    counted = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_freq"))
    return counted.groupBy(*group_cols).agg(
        F.sum("_freq").alias("n"),
        F.percentile(F.col(value), F.lit(0.5), F.col("_freq")).cast("double").alias(out),
    )


def year_of(date: str = "date_of_transfer") -> Column:
    """First four characters of a date text."""
    return F.substring(F.col(date), 1, 4)


def month_of(date: str = "date_of_transfer") -> Column:
    """First seven characters (yyyy-MM) of a date text."""
    return F.substring(F.col(date), 1, 7)


def day_of(date: str) -> Column:
    """The calendar date of a 'yyyy-MM-dd ...' text."""
    return F.to_date(F.substring(F.col(date), 1, 10))


def month_index(yyyy_mm: Column) -> Column:
    """Months since year 0 of a 'yyyy-MM' text, for month arithmetic."""
    return F.substring(yyyy_mm, 1, 4).cast("int") * 12 + F.substring(yyyy_mm, 6, 2).cast("int") - 1


def month_text(index: Column) -> Column:
    """Inverse of ``month_index``."""
    return F.format_string(
        "%04d-%02d", F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int")
    )
