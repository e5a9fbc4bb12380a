"""Dense numbering within groups that survives a hot group.

``row_number().over(Window.partitionBy(g).orderBy(...))`` sends every row of
a group to one task.  When one outward code holds a large share of all
properties that task becomes the whole job.  Here the rows are numbered in
slices of the full sort order (see ``slices``); a slice that starts inside a
group counts on from the slices before it.  The numbers equal those of the
window version.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.operators.slices import GROUP, PLACE, SLICE, group_runs, handed_on, in_slices


def number_within(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "rn") -> DataFrame:
    """Add ``out`` = 1..n within each group, ascending by ``order_cols``.

    ``group_cols + order_cols`` must be unique per row, which makes the
    numbering deterministic.
    """
    slices = in_slices(df, group_cols, order_cols)
    rows = slices.groupBy(SLICE, GROUP).agg(F.count(F.lit(1)).alias("n"), F.min(PLACE).alias("at"))
    edges = rows.groupBy(SLICE).agg(
        F.min_by(GROUP, "at").alias("first"), F.max_by(GROUP, "at").alias("last"), F.max_by("n", "at").alias("n")
    )
    # one row for each slice
    before = handed_on([tuple(r) for r in edges.collect()], lambda a, b: a + b)
    columns = df.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(GROUP).to_numpy()
            if group is None:
                group, last = groups[0], before.get(batch.column(SLICE)[0].as_py(), 0)
            starts = group_runs(groups)
            numbers = np.arange(1, len(groups) + 1) - np.repeat(starts, np.diff([*starts, len(groups)]))
            if groups[0] == group:
                numbers[: starts[1] if len(starts) > 1 else None] += last
            group, last = groups[-1], numbers[-1]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], pa.array(numbers)], [*columns, out])

    return slices.mapInArrow(number, slices.select(*columns).withColumn(out, F.lit(0).cast("long")).schema)
