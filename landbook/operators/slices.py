"""Work through sorted groups in slices, so that no group has to fit one task.

The rows are cut into contiguous slices of their sort order, one for each
partition, and a hot group simply spans many of them.  What a slice needs to
know about the slices before it is small (how many rows its first group has
had so far, or that group's last few rows): each slice reports what its last
group hands on, these reports are followed from slice to slice, and only the
first group of a slice is corrected by them.  No row is joined back.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.session import checkpointed

#: Added columns: the slice, the row's place in it, and a hash that tells neighbouring groups apart.
SLICE, PLACE, GROUP = "_slice", "_place", "_group"


def in_slices(df: DataFrame, group_cols: list[str], order_cols: list[str], drop_copies: bool = False) -> DataFrame:
    """``df`` in order of group and ``order_cols``, written down slice by slice.

    Equal rows meet in one slice, where ``drop_copies`` keeps one of them.
    """
    sort_cols = [*group_cols, *order_cols]
    nulls = [F.isnull(c) for c in group_cols]  # a hash alone skips nulls
    rows = df.repartitionByRange(*sort_cols)
    rows = rows.distinct() if drop_copies else rows
    return checkpointed(
        rows.sortWithinPartitions(*sort_cols)
        .withColumns({
            SLICE: F.spark_partition_id(),
            PLACE: F.monotonically_increasing_id(),
            GROUP: F.xxhash64(F.lit(0), *group_cols, *nulls),
        })
    )


def handed_on(
    ends: list[tuple[int, int, int, Any]], combine: Callable[[Any, Any], Any]
) -> dict[int, Any]:
    """What the first group of each slice takes over from earlier slices.

    ``ends`` has (slice, first group, last group, what the slice's rows of its
    last group hand on); slices whose first group is new are left out.
    """
    taken, group, state = {}, None, None
    for number, first, last, own in sorted(ends, key=lambda end: end[0]):
        if state is not None and group == first:
            taken[number] = state
            own = combine(state, own) if first == last else own
        group, state = last, own
    return taken


def group_runs(groups: np.ndarray) -> np.ndarray:
    """Where in ``groups`` each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else np.zeros(0, int)
