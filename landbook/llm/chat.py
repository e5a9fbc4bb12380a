"""Turn reply trees into formatted conversations with a loss mask.

A reply tree has one row per message: its tree, its node number, the number of
the message it answers (null for a first message), a role, a text and a score.
Every path from a first message to a leaf is one conversation.  Paths are
found by self-joins that double in reach: after k rounds each leaf knows its
nearest 2^k ancestors, so a path of n messages takes log2(n) rounds.  Paths of
a tree are ranked by the sum of their scores, and each chosen one is written
as a single text:

    <|start|>ROLE<|message|>TEXT<|end|> ...

Control strings inside roles and texts, of this template and of common others,
get a backslash after their first character, and one more if they already
have some, so the original can always be read back.  ``loss`` lists where the
assistant's texts stand, as start and length in code points.

Defined results for unusual rows: null roles and texts count as empty; null
tree ids form one tree; an answer to a message that does not exist starts a
conversation; messages whose ancestors form a circle have no first message
and are left out; an empty table gives an empty result.  Only the named
columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landbook.session import checkpointed

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: What follows the first character, "<" or "[", of a control string.
_CONTROL = r"(\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _CONTROL, "$1$2$3")


def as_tree(conversations: DataFrame) -> DataFrame:
    """The reply tree of plain conversations, in which every turn answers the one before.

    Rows go by turn; equal turns go by role and text, and a null turn is last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    node = F.row_number().over(order)
    return conversations.select(
        F.col("conv_id").alias("tree"),
        node.alias("node"),
        F.when(node > 1, node - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def root_to_leaf_paths(tree: DataFrame) -> DataFrame:
    """(tree, leaf, node, back): the nodes of every path, ``back`` steps before its leaf."""
    nodes = checkpointed(tree.select("tree", "node", "parent"))
    parents = nodes.select(F.col("tree").alias("_tree"), F.col("node").alias("_node"), F.col("parent").alias("_up"))

    def at(node: str) -> Column:
        return F.col("tree").eqNullSafe(F.col("_tree")) & (F.col(node) == F.col("_node"))

    # an ancestor that is not in the table does not count
    up = nodes.join(parents.drop("_up"), at("parent")).select("tree", "node", F.col("parent").alias("up"))
    answered = up.select(F.col("tree").alias("_tree"), F.col("up").alias("_node"))
    paths = nodes.join(answered, at("node"), "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("back")
    )
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach, up, paths = 1, checkpointed(up), checkpointed(paths)
    while reach < longest and not up.isEmpty():
        hop = up.select(F.col("tree").alias("_tree"), F.col("node").alias("_node"), "up")
        further = paths.join(hop, at("node")).select("tree", "leaf", F.col("up").alias("node"), F.col("back") + reach)
        paths = checkpointed(paths.union(further))
        up = checkpointed(
            up.withColumnRenamed("up", "over").join(hop, at("over")).groupBy("tree", "node").agg(F.min("up").alias("up"))
        )
        reach *= 2
    if up.isEmpty():
        return paths
    # what still has ancestors beyond the size of its tree runs in a circle
    circling = up.select(F.col("tree").alias("_tree"), F.col("node").alias("_node")).distinct()
    return paths.join(circling, at("leaf"), "left_anti")


def format_trees(tree: DataFrame, best: int | None = None) -> DataFrame:
    """(tree, leaf, score, rank, n_turns, formatted, loss), one row per chosen path.

    ``best`` keeps that many paths of each tree; all are kept by default.
    """
    content = tree.select(
        F.col("tree").alias("_tree"),
        F.col("node").alias("_node"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    turns = (
        root_to_leaf_paths(tree)
        .join(content, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("node") == F.col("_node")))
        .withColumn("head", head)
        .withColumn("body", escape(F.col("text")))
        .withColumn("piece", F.concat("head", "body", F.lit(END)))
    )
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.col("back").desc())
    ends = F.sum(F.length("piece")).over(so_far)
    mask = F.when(
        F.col("role") == "assistant",
        F.struct(
            (F.col("end") - F.length("piece") + F.length("head")).alias("start"),
            F.length("body").cast("long").alias("length"),
        ),
    )
    paths = (
        turns.withColumn("end", ends)
        .groupBy("tree", "leaf")
        .agg(
            F.sum("score").alias("score"),
            F.count(F.lit(1)).alias("n_turns"),
            F.sort_array(F.collect_list(F.struct("end", "piece", mask.alias("mask")))).alias("turns"),
        )
    )
    ranked = paths.withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.col("score").desc(), "leaf"))
    )
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    return ranked.select(
        "tree",
        "leaf",
        "score",
        "rank",
        "n_turns",
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.mask", lambda m: m.isNotNull()).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), MESSAGE, 1)).alias("role"),
            unescape(F.substring_index(p, MESSAGE, -1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The original texts under the loss mask, one after the other."""
    texts = F.transform(
        loss, lambda m: unescape(F.substr(formatted, (m["start"] + 1).cast("int"), m["length"].cast("int")))
    )
    return F.array_join(texts, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and return digests of what can be read back from the output."""
    made = format_trees(as_tree(conversations))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        made.withColumn("turns", turns)
        .withColumn("learned", read_loss(F.col("formatted"), F.col("loss")))
        .select(
            F.col("tree").alias("conv_id"),
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
