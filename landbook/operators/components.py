"""Connected components of an edge list, as iterated joins.

Each node starts labelled with itself.  A round gives every node the
smallest label among itself and its neighbours, after jumping each label to
its own label's label (pointer jumping), which halves chain lengths.  The
labels are checkpointed every round so the lineage stays short, and the loop
stops when a round changes nothing.  Whether a label has changed is all
that goes to the driver.

Groups that link many nodes should be given as star edges (every member to
one representative), never as all pairs; a hub with many edges is a skewed
join key that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) with label = smallest node of the node's component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type (a
    struct compares field by field).  Self loops are allowed and make a
    node appear on its own.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = checkpointed(both.distinct())
    labels = checkpointed(
        both.groupBy("src")
        .agg(F.min("dst").alias("m"))
        .select(F.col("src").alias("node"), F.least(F.col("m"), F.col("src")).alias("label"))
    )
    while True:
        # jumping first leaves the aggregation last, so a checkpoint is laid out by node
        ahead = labels.select(F.col("node").alias("via"), F.col("label").alias("ahead"))
        jumped = labels.join(ahead, F.col("label") == F.col("via"), "left").select(
            "node", F.least("label", F.coalesce("ahead", "label")).alias("label"), F.col("label").alias("was")
        )
        known = jumped.select(F.col("node").alias("dst"), "label")
        neighbour = both.join(known, "dst").select(F.col("src").alias("node"), "label")
        rows = jumped.unionByName(neighbour, allowMissingColumns=True)
        # only a node's own row says what its label was
        new = checkpointed(rows.groupBy("node").agg(F.min("label").alias("label"), F.max("was").alias("was")))
        labels = new.select("node", "label")
        # labels only ever get smaller, so this ends
        if new.where("label != was").isEmpty():
            return labels
