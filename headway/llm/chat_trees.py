"""Reply trees to training conversations.

Messages answer other messages, so a tree can hold many conversations. Self-joins that double their
reach each time find every message's root, depth and summed score; the best branches of each tree
are chosen by score and each root-to-leaf path is written as one conversation. The number of joins
grows with the logarithm of the deepest tree.

A turn is written as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>`` with a line feed.
Control strings inside roles and texts get a backslash after ``<``, which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.common import along, pin

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|n|>"


def escape(text: Column) -> Column:
    """One more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def linear_replies(turns: DataFrame, tree: str, order: str, role: str, text: str) -> DataFrame:
    """Turns in a fixed order as messages that each answer the one before.

    Turns with equal order, nulls first, are taken by role and text, so the result is the same every time.
    """
    rows = turns.select(F.col(tree).alias("tree"), F.col(order).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    node = F.row_number().over(Window.partitionBy("tree").orderBy("turn", "role", "text")).cast("long")
    numbered = rows.withColumn("node", node)
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return numbered.select("tree", "node", parent.alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def best_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """(leaf, node, depth) of the messages on the ``best`` highest-scored branches of each tree.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` and ``score``. A message
    whose parent is not there starts a tree of its own. Equal scores are taken by the leaf's number.
    Messages that answer each other in a circle have no root and are left out.
    """
    # Structs compare equal field by field, nulls too, so trees without a name work like others.
    key, up = F.struct("tree", "node"), F.when(F.col("parent").isNotNull(), F.struct("tree", F.col("parent").alias("node")))
    keyed = pin(messages.select(key.alias("node"), up.alias("up"), F.coalesce("score", F.lit(0.0)).alias("score")), "replies")
    there = keyed.select(F.col("node").alias("up"), F.lit(True).alias("there"))
    step = keyed.join(there, "up", "left").select("node", F.when(F.col("there"), F.col("up")).alias("up"), "score", F.lit(1).alias("depth"))
    leaves = keyed.select("node").join(keyed.select(F.col("up").alias("node")).dropna(), "node", "left_anti")
    step = pin(step, "replies-reach")
    rooted, rising, reach = step.filter("up is null"), step.filter("up is not null"), []
    limit = keyed.count()
    # Only messages that have not reached their root yet take part in the next round.
    while 1 << len(reach) <= 2 * limit and not rising.isEmpty():
        reach.append(rising.select("node", "up"))
        above = rooted.unionByName(rising).select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("depth").alias("steps"))
        joined = rising.join(above, "up")
        further = joined.select("node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"), (F.col("depth") + F.col("steps")).alias("depth"))
        further = pin(further, "replies-reach")
        rooted, rising = rooted.unionByName(further.filter("up is null")), further.filter("up is not null")
    rank = F.row_number().over(Window.partitionBy("node.tree").orderBy(F.desc("score"), "node.node"))
    path = rooted.join(leaves, "node").withColumn("rank", rank).filter(F.col("rank") <= best).select(F.col("node").alias("leaf"), "node")
    for jump in reversed(reach):
        above = path.join(jump, "node").select("leaf", F.col("up").alias("node"))
        path = pin(path.unionByName(above), "replies-path")  # it is read twice in every round
    return path.join(rooted.select("node", "depth"), "node").select("leaf", "node", "depth")


def format_conversations(messages: DataFrame, best: int = 1, learn: str = "assistant") -> DataFrame:
    """(tree, leaf, text, learned) for each chosen path.

    ``learned`` lists where the texts of the role ``learn`` stand, as code points with exclusive
    ends: the loss mask. Null roles and texts are empty.
    """
    messages = pin(messages, "replies-messages")
    words = messages.select(F.struct("tree", "node").alias("node"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = best_paths(messages, best).join(words, "node")
    head = F.concat(F.lit(START), F.regexp_replace(escape(F.col("role")), "\n", LINE), F.lit("\n"))
    turn = F.struct("depth", head.alias("head"), escape(F.col("text")).alias("text"), (F.col("role") == learn).alias("learn"))
    paths = turns.groupBy("leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    span = "struct<start: int, end: int>"

    def mark(at: Column, turn: Column) -> tuple[Column, Column]:
        start = at + F.length(turn["head"])
        end = start + F.length(turn["text"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return end + len(END), F.when(turn["learn"], own).otherwise(F.array().cast(f"array<{span}>"))

    learned = along(F.col("turns"), span, mark)
    return paths.select("leaf.tree", F.col("leaf.node").alias("leaf"), text.alias("text"), learned.alias("learned"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = unescape(F.regexp_replace(part.substr(F.lit(1), line - 1), r"<\|n\|>", "\n"))
        body = part.substr(line + 1, F.length(part) - line - len(END))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def read_learned(text: Column, learned: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(learned, lambda span: unescape(text.substr(span["start"] + 1, span["end"] - span["start"])))
