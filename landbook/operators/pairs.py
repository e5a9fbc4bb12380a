"""Consecutive rows within a group, without a per-group window.

A ``lag`` window partitioned by property key would put every sale of one key
into one task.  Instead the rows are sorted in slices (see ``slices``), where
the row before is the one next to it; the first row of a slice takes over the
last one of the slice before.  No row is joined back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.operators.slices import GROUP, PLACE, SLICE, handed_on, in_slices


def consecutive_pairs(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    carry: list[str],
    prev_prefix: str = "prev_",
    *,
    with_first: bool = False,
    drop_copies: bool = False,
) -> DataFrame:
    """One row per consecutive pair within each group.

    Output: group columns, ``carry`` columns of the later row, and the same
    columns of the earlier row prefixed with ``prev_prefix``.  With
    ``with_first`` the first row of each group is returned too, with nothing
    before it.  With ``drop_copies`` equal rows count once.
    """
    cols = list(dict.fromkeys([*order_cols, *carry]))
    df = df.select(*group_cols, *cols)
    # missing values are no group
    df = df if with_first else df.dropna(subset=group_cols)
    slices = in_slices(df, group_cols, order_cols, drop_copies)
    ends = slices.groupBy(SLICE).agg(F.min_by(GROUP, PLACE), F.max_by(GROUP, PLACE), F.max_by(F.struct(*cols), PLACE))
    # one row for each slice
    before = handed_on([tuple(r) for r in ends.collect()], lambda _, own: own)
    before = {number: tuple(row) for number, row in before.items()}
    kept = [*group_cols, *cols]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, own = batch.column(GROUP).to_numpy(), [batch.column(c) for c in cols]
            if last is None:
                row = before.get(batch.column(SLICE)[0].as_py())
                group = None if row is None else groups[0]
                last = [pa.array([v], c.type) for v, c in zip(row or [None] * len(cols), own, strict=True)]
            follows = np.concatenate([[group is not None and groups[0] == group], groups[1:] == groups[:-1]])
            earlier = [pa.concat_arrays([v, c[:-1]]) for v, c in zip(last, own, strict=True)]
            group, last = groups[-1], [c[-1:] for c in own]
            rows = [*[batch.column(c) for c in kept], *earlier, pa.array(follows)]
            yield pa.RecordBatch.from_arrays(rows, [*kept, *[prev_prefix + c for c in cols], "_follows"])

    shape = slices.select(*kept, *[F.col(c).alias(prev_prefix + c) for c in cols], F.lit(True).alias("_follows"))
    pairs = slices.mapInArrow(pair, shape.schema)
    if not with_first:
        return pairs.where("_follows").drop("_follows")
    return pairs.select(*kept, *[F.when(F.col("_follows"), F.col(prev_prefix + c)).alias(prev_prefix + c) for c in cols])
