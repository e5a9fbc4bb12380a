"""Recent sales of comparable properties for every new sale.

A comparable is an earlier standard-price sale of another property with the
same outward code, property type and tenure.  The sales of such a group are
worked through in date order, in slices (see ``slices``), so a busy outward
code takes as many tasks as it needs.  Between slices only the few last sales
travel that a later sale could still ask for.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landbook import schema as S
from landbook.functions.address import has_usable_outcode, text, with_property_key
from landbook.operators.slices import GROUP, SLICE, group_runs, handed_on, in_slices
from landbook.plans.monthly_reports import apply_record_status, feed_records
from landbook.sources import tables

# What is kept of a sale, and handed on from slice to slice.
_SALE = pa.schema([
    (GROUP, pa.int64()), ("address", pa.int64()), ("known", pa.bool_()), ("subject", pa.bool_()),
    ("transaction_id", pa.string()), ("price", pa.int64()), ("date_of_transfer", pa.string()),
])
# What a slice reports: its first and last group, and what it hands on.
_ENDS = pa.schema([
    ("slice", pa.int32()), ("first", pa.int64()), ("last", pa.int64()), ("sales", pa.list_(pa.struct(list(_SALE))))
])
COMPARABLES = "transaction_id string, rank int, comparable_id string, comparable_price long, comparable_date string"


def current_sales(history: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row for each transaction after all records, the history being an empty ``batch_month`` before all others."""
    first = history.withColumns({"batch_month": F.lit(""), "received_at": F.lit(None).cast("timestamp_ntz")})
    return apply_record_status(feed_records(first.unionByName(monthly.select(first.columns))))


def _last_needed(addresses: list[int], count: int) -> list[int]:
    """Positions of the rows that are among the last ``count`` once any one address is left out, 2 * ``count`` at most."""
    kept, seen = [], Counter()
    for i in range(len(addresses) - 1, -1, -1):
        rest = max((n for address, n in seen.items() if address != addresses[i]), default=0)
        if len(kept) - rest < count:
            kept.append(i)
            seen[addresses[i]] += 1
        if len(kept) == 2 * count:
            break
    return kept[::-1]


def _recent(sales: pa.Table, count: int) -> pa.Table:
    """The known sales of the last group that later sales may need: of the last date, and of the dates before it."""
    group = sales.column(GROUP).to_numpy()
    start = group_runs(group)[-1]
    known = start + np.flatnonzero(sales.column("known").to_numpy()[start:])
    rows = sales.take(pa.array(known))
    dates = rows.column("date_of_transfer").to_pylist()
    border = next((i + 1 for i in range(len(dates) - 1, -1, -1) if dates[i] != dates[-1]), 0)
    addresses = rows.column("address").to_pylist()
    kept = _last_needed(addresses[:border], count) + [border + i for i in _last_needed(addresses[border:], count)]
    rows = rows.take(pa.array(kept, pa.int64()))
    return rows.set_column(3, "subject", pa.array(np.zeros(len(rows), bool)))


def _found(sales: pa.Table, count: int) -> pa.Table:
    """The last ``count`` comparables of every subject among ``sales``, which are in order."""
    group, address = sales.column(GROUP).to_numpy(), sales.column("address").to_numpy()
    known = np.flatnonzero(sales.column("known").to_numpy())
    dates = np.unique(sales.column("date_of_transfer").to_numpy(), return_inverse=True)[1]
    both = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (dates[1:] != dates[:-1])]))
    # for every known sale, the place before the run of its own address, so that one step leaves the run
    runs = group_runs(address[known])
    before = np.repeat(runs, np.diff([*runs, len(known)])) - 1
    subjects, ranks, others = [], [], []
    for i in np.flatnonzero(sales.column("subject").to_numpy()):
        at = np.searchsorted(known, both[np.searchsorted(both, i, "right") - 1]) - 1
        rank = 0
        while at >= 0 and rank < count and group[known[at]] == group[i]:
            if address[known[at]] == address[i]:
                at = before[at]
                continue
            rank += 1
            subjects.append(i)
            ranks.append(rank)
            others.append(known[at])
            at -= 1
    chosen = sales.take(pa.array(others, pa.int64()))
    return pa.table({
        "transaction_id": sales.column("transaction_id").take(pa.array(subjects, pa.int64())),
        "rank": pa.array(ranks, pa.int32()),
        "comparable_id": chosen.column("transaction_id"),
        "comparable_price": chosen.column("price"),
        "comparable_date": chosen.column("date_of_transfer"),
    })


def comparable_sales(sales: DataFrame, subjects: str, count: int = 5) -> DataFrame:
    """The ``count`` most recent comparables of every sale for which ``subjects`` holds.

    ``sales`` has one row for each transaction.  Equal dates go by the
    greater transaction id; sales without a usable outward code have none.
    """
    group = ["outcode", "property_type", "duration"]
    keyed = with_property_key(sales).where(has_usable_outcode())
    rows = keyed.select(
        "outcode", text("property_type").alias("property_type"), text("duration").alias("duration"),
        F.xxhash64("paon", "saon", "street", "locality").alias("address"),
        (text("ppd_category_type") == "A").alias("known"),
        F.coalesce(F.expr(subjects), F.lit(False)).alias("subject"),
        "transaction_id", "price", "date_of_transfer",
    ).where("known or subject")
    slices = in_slices(rows, group, ["date_of_transfer", "transaction_id"]).select(SLICE, *_SALE.names)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, number, recent = None, None, _SALE.empty_table()
        for batch in batches:
            if batch.num_rows:
                sales = pa.Table.from_batches([batch])
                if first is None:
                    first, number = batch.column(GROUP)[0].as_py(), batch.column(SLICE)[0].as_py()
                last = batch.column(GROUP)[-1].as_py()
                recent = _recent(pa.concat_tables([recent, sales.select(_SALE.names).cast(_SALE)]), count)
        if first is not None:
            yield pa.RecordBatch.from_pylist(
                [{"slice": number, "first": first, "last": last, "sales": recent.to_pylist()}], _ENDS
            )

    def combine(a: list[dict], b: list[dict]) -> list[dict]:
        return _recent(pa.Table.from_pylist(a + b, _SALE), count).to_pylist() if a + b else []

    found = slices.mapInArrow(ends, from_arrow_schema(_ENDS)).collect()  # a few sales a slice
    before = handed_on([(r[0], r[1], r[2], [s.asDict() for s in r[3]]) for r in found], combine)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = None
        for batch in batches:
            if batch.num_rows:
                if recent is None:
                    recent = pa.Table.from_pylist(before.get(batch.column(SLICE)[0].as_py(), []), _SALE)
                sales = pa.Table.from_batches([batch]).select(_SALE.names).cast(_SALE)
                sales = pa.concat_tables([recent, sales]).combine_chunks()
                yield from _found(sales, count).to_batches()
                recent = _recent(sales, count)

    return slices.mapInArrow(search, COMPARABLES)


def comparable_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five comparables for every sale whose last record came with a monthly file."""
    sales = current_sales(tables.price_paid(spark, folder).select(*S.RECORD_FIELDS), tables.pp_monthly(spark, folder))
    return comparable_sales(sales, "batch_month != ''")
