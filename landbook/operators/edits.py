"""Pairs of strings one character edit apart, found by equi-joins.

Comparing every pair of names in a group is quadratic.  Instead each name
emits its deletion neighbourhood: itself, and itself with character i
removed for every position i.  Two different names are one edit apart
exactly when

* both give the same string after removing the same position
  (a replaced character), or
* one, after removing a position, equals the other (an inserted or deleted
  character).

Both cases are equi-joins on (group, position, string) or (group, string),
so candidates are exactly the answer pairs and the work grows with the
total name length, not with the square of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _deletions(names: DataFrame, group_cols: list[str], name: str) -> DataFrame:
    n = F.char_length(F.col(name))
    pos = F.explode(F.sequence(F.lit(1), n))
    d = names.where(n > 0).select(*group_cols, name, pos.alias("pos"))
    removed = F.concat(
        F.substring(F.col(name), F.lit(1), F.col("pos") - 1),
        F.expr(f"substring(`{name}`, pos + 1)"),
    )
    return d.withColumn("shorter", removed)


def one_edit_pairs(names: DataFrame, group_cols: list[str], name: str) -> DataFrame:
    """Unordered pairs (name_a < name_b) of distinct names one edit apart.

    ``names`` holds one row per (group, name); output columns are the group
    columns, ``name_a`` and ``name_b``.
    """
    names = names.select(*group_cols, name).distinct()
    dels = _deletions(names, group_cols, name)
    a, b = dels.alias("a"), dels.alias("b")
    same_pos = a.join(
        b,
        [F.col(f"a.{c}") == F.col(f"b.{c}") for c in group_cols]
        + [F.col("a.pos") == F.col("b.pos"), F.col("a.shorter") == F.col("b.shorter"), F.col(f"a.{name}") < F.col(f"b.{name}")],
    ).select(*[F.col(f"a.{c}").alias(c) for c in group_cols], F.col(f"a.{name}").alias("x"), F.col(f"b.{name}").alias("y"))
    orig = names.select(*group_cols, F.col(name).alias("shorter"))
    indel = dels.join(orig, [*group_cols, "shorter"]).select(
        *group_cols, F.col(name).alias("x"), F.col("shorter").alias("y")
    )
    pairs = same_pos.unionByName(indel).select(
        *group_cols, F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b")
    )
    return pairs.distinct().where(F.levenshtein("name_a", "name_b") == 1)
