"""How monthly files revise published sales counts and median prices.

A release changes few sales of a month that was published before, so its
median is followed instead of computed again: with k changes it can move by k
places at most.  Sales are counted by price, and of the prices published
first only those within reach of their median are looked at; all others count
as lower or higher.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landbook.functions.stats import month_of
from landbook.plans.monthly_reports import feed_records, record_order
from landbook.sources import tables

REVISIONS = (
    "release string, district string, sale_month string, n_before long, n_after long, "
    "median_before double, median_after double"
)
GROUP = ["district", "sale_month"]


def _standing() -> Column:
    """What the statistics need to know of a record."""
    counts = (F.col("ppd_category_type") == "A") & (F.col("record_status") != "D")
    return F.struct("district", month_of().alias("sale_month"), "price", counts.alias("counts"))


def final_states(records: DataFrame) -> DataFrame:
    """How each batch leaves each of its transactions."""
    return records.groupBy("transaction_id", "batch_month").agg(F.max_by(_standing(), record_order()).alias("now"))


def published_changes(states: DataFrame) -> DataFrame:
    """The net number ``n`` of sales of each price that a release adds (or, below 0, removes).

    The sales known before any release are those of the release ''.
    """
    # one shuffle for copies and for the state before
    states = states.repartition("transaction_id").groupBy("transaction_id", "batch_month").agg(F.max("now").alias("now"))
    before = F.lag("now").over(Window.partitionBy("transaction_id").orderBy("batch_month"))

    def side(name: str, n: int) -> Column:
        return F.struct(F.col(name).alias("sale"), F.lit(n).alias("n"))

    moves = states.withColumn("before", before).select(
        F.col("batch_month").alias("release"), F.inline(F.array(side("before", -1), side("now", 1)))
    )
    changes = moves.where("sale.counts").groupBy("release", "sale.district", "sale.sale_month", "sale.price").agg(F.sum("n").alias("n"))
    return changes.where("n != 0")


def _median(prices: np.ndarray, counts: np.ndarray, lower: int, total: int) -> float | None:
    """Median of ``total`` prices, of which ``lower`` ones come before ``prices``, each there ``counts`` times."""
    if not total:
        return None
    middle = np.array([(total - 1) // 2, total // 2]) - lower
    return float(prices[np.searchsorted(np.cumsum(counts), middle, side="right")].sum()) / 2


def _followed(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """The revisions of one district and month, release after release."""
    sales, priced = rows["sales"][0].as_py(), rows["priced"][0].as_py()
    start = rows.filter(pc.and_(pc.equal(rows["release"], ""), rows["price"].is_valid())).sort_by("price")
    near, counts = start["price"].to_numpy(), start["n"].to_numpy()
    lower = start["upto"][0].as_py() - int(counts[0]) if len(near) else 0
    higher = priced - lower - int(counts.sum())
    # beyond the near prices only the number of sales matters
    lowest, highest = near[0] if lower else None, near[-1] if higher else None
    out, median = [], _median(near, counts, lower, priced)
    changes = rows.filter(pc.not_equal(rows["release"], "")).sort_by("release")
    releases = changes["release"].to_numpy()
    for release in dict.fromkeys(releases.tolist()):
        part = changes.filter(pa.array(releases == release))
        n, known = part["n"].to_numpy(), part["price"].is_valid().to_numpy()
        price, step = part["price"].fill_null(0).to_numpy()[known], n[known]
        under = np.zeros(len(price), bool) if lowest is None else price < lowest
        over = np.zeros(len(price), bool) if highest is None else price > highest
        lower, higher = lower + int(step[under].sum()), higher + int(step[over].sum())
        here = ~under & ~over
        near, at = np.unique(np.concatenate([near, price[here]]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, step[here]]), len(near)).astype(int)
        after, priced = sales + int(n.sum()), lower + int(counts.sum()) + higher
        new = _median(near, counts, lower, priced)
        if (after, new) != (sales, median):
            out.append([release, *[k.as_py() for k in key], sales, after, median, new])
        sales, median = after, new
    kinds = [pa.string()] * 3 + [pa.int64()] * 2 + [pa.float64()] * 2
    names = ["release", *GROUP, "n_before", "n_after", "median_before", "median_after"]
    return pa.table([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names)


def _followed_releases(states: DataFrame) -> DataFrame:
    """Revisions by the states in which batches leave transactions."""
    by_price = Window.partitionBy(*GROUP).orderBy("price")
    whole = by_price.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.when(F.col("release") == "", F.col("n")).otherwise(0)
    first_priced = F.when(F.col("price").isNotNull(), first).otherwise(0)
    rows = published_changes(states).withColumns({
        "sales": F.sum(first).over(whole),
        "priced": F.sum(first_priced).over(whole),
        "reach": F.sum(F.when(F.col("release") != "", F.abs("n")).otherwise(0)).over(whole),
        "upto": F.sum(first_priced).over(by_price.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    last, middle, reach = F.col("upto"), F.col("priced") + 1, 2 * F.col("reach") + 3
    near = (2 * last >= middle - reach) & (2 * (last - F.col("n") + 1) <= middle + reach)
    rows = rows.where("reach > 0").where((F.col("release") != "") | near)
    return rows.drop("reach").groupBy(*GROUP).applyInArrow(_followed, REVISIONS)


def price_revisions(records: DataFrame) -> DataFrame:
    """One row for each release, district and month whose count or median it changes.

    ``records`` carry their ``batch_month``, which is empty for those known
    before the first release.  Sales without a price count, but have no part
    in the median.
    """
    return _followed_releases(final_states(records))


def price_statistics_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions of the history's figures by every monthly file.

    Copies in the history agree, so its sales need no ordering by whole records.
    """
    history = tables.price_paid(spark, folder).select("transaction_id", F.lit("").alias("batch_month"), _standing().alias("now"))
    feed = final_states(feed_records(tables.pp_monthly(spark, folder)))
    return _followed_releases(history.where("now.counts").unionByName(feed))
