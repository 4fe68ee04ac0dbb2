"""Chat formatting of reply trees.

Messages name the message they answer, so a conversation is a tree and a
training example is one path through it.  Pointers to ancestors are doubled by
joining the table of pointers with itself: after a few joins every message
knows its root, depth and the score of its path, however deep the tree is.  The
best branches are chosen from that, expanded with the same pointers, and each
is written as one text with a mask of what a model should learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.session import remove_stage, store_stage

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
# First characters and continuations of strings that steer chat models; a backslash between the two makes them plain text.
CONTROL = r"([<\[])(?=\||/?s>|</?SYS>>|/?INST\])"
LEARNED_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    """Text in which no control string is left; ``unescape`` restores it."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _tree_key() -> Column:
    """``tree_id`` inside a struct, which joins with its equals even if the id is NULL."""
    return F.struct("tree_id").alias("tree_id")


def branches(messages: DataFrame, branches_per_tree: int = 1) -> DataFrame:
    """``tree_id, branch, position, message_id`` of the best root-to-leaf paths of each tree.

    ``messages`` holds ``tree_id, message_id, parent_id, score``.  Paths are
    ranked by the sum of their scores (NULL counts as 0), then longer ones
    first, then by the leaf's id.  A parent that isn't in the tree makes its
    reply a root; messages that answer each other in a circle, and replies to
    them, have no root and are on no path.  Messages whose ``tree_id`` is NULL
    form one tree.
    """
    spark = messages.sparkSession
    nodes = messages.select(_tree_key(), F.col("message_id").alias("node"), F.col("parent_id").alias("up"),
                            F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    known = nodes.select("tree_id", F.col("node").alias("up"), F.col("node").alias("found"))
    pointers, path = store_stage(nodes.join(known, ["tree_id", "up"], "left").select(
        "tree_id", "node", F.col("found").alias("up"), F.lit(1).cast("long").alias("depth"), "score"))
    levels, stored, open_before = [pointers], [path], None
    # Every doubling brings more messages to their root, until only circles are left.
    while (still_open := pointers.where("up is not null").count()) not in (0, open_before):
        open_before = still_open
        ahead = pointers.select("tree_id", F.col("node").alias("up"), F.col("up").alias("next"),
                                F.col("depth").alias("more"), F.col("score").alias("further"))
        pointers, path = store_stage(pointers.join(ahead, ["tree_id", "up"], "left").select(
            "tree_id", "node", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            (F.col("score") + F.coalesce("further", F.lit(0.0))).alias("score")))
        levels.append(pointers)
        stored.append(path)

    answered = levels[0].where("up is not null").select("tree_id", F.col("up").alias("node")).distinct()
    leaves = pointers.where("up is null").join(answered, ["tree_id", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("depth"), "node"))
    members = (leaves.withColumn("branch", rank).where(F.col("branch") <= branches_per_tree)
               .select("tree_id", "branch", "node", F.col("depth").alias("position")))
    # Each level adds the ancestors as many steps up as it spans, so every one is added exactly once.
    # Levels are stored one by one: a plan of all of them would grow with the depth of the trees.
    for level, pointers in enumerate(levels):
        here = F.struct("node", "position")
        above = F.struct(F.col("up").alias("node"), (F.col("position") - (1 << level)).alias("position"))
        step = pointers.select("tree_id", "node", "up")
        members, path = store_stage(
            members.join(step, ["tree_id", "node"], "left")
            .select("tree_id", "branch", F.explode(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))).alias("m"))
            .select("tree_id", "branch", "m.node", "m.position"))
        remove_stage(spark, stored[level])
        stored[level] = path
        if level:
            remove_stage(spark, stored[level - 1])
    return members.select("tree_id.tree_id", "branch", "position", F.col("node").alias("message_id"))


def format_chats(messages: DataFrame, branches_per_tree: int = 1, learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """One text per chosen branch: ``tree_id, branch, formatted, loss_spans``.

    ``messages`` holds ``tree_id, message_id, parent_id, role, text, score``,
    with ids unique within a tree.  A turn is written as a mark, its role, a
    mark, its text and an end mark; control strings inside are escaped, and a
    NULL role or text is empty.  Messages whose ``tree_id`` is NULL form one tree.
    ``loss_spans`` lists the learned texts as
    ``turn`` (from 0) and ``start`` and ``length`` in characters after that
    turn's mark.  An empty table gives no rows; other columns are ignored.
    """
    clean = lambda name: escape(F.coalesce(F.col(name), F.lit("")))
    texts = messages.select(_tree_key(), "message_id", F.coalesce("role", F.lit("")).isin(*learned_roles).alias("learned"),
                            F.concat(clean("role"), F.lit(BODY)).alias("head"), clean("text").alias("body"))
    turn = F.struct("position", "learned", "head", "body")
    whole = (branches(messages, branches_per_tree).withColumn("tree_id", _tree_key()).join(texts, ["tree_id", "message_id"])
             .groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    spans = F.transform("turns", lambda t, i: F.when(t["learned"], F.struct(
        i.alias("turn"), F.length(t["head"]).alias("start"), F.length(t["body"]).alias("length"))))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(F.lit(TURN), t["head"], t["body"], F.lit(END))), "")
    return whole.select("tree_id.tree_id", "branch", formatted.alias("formatted"), F.array_compact(spans).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """``array<struct<role, text>>`` of a formatted chat, as they were before formatting."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t, i: i > 0)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, BODY, -1), END, 1)).alias("text")))


def read_learned(chats: DataFrame) -> DataFrame:
    """``chats`` with ``learned``, all text under the loss mask in order and as it was before formatting."""
    split = chats.withColumn("__turns", F.split("formatted", r"<\|turn\|>"))
    cut = F.transform("loss_spans", lambda s: F.substring(F.get("__turns", s["turn"] + 1), s["start"] + 1, s["length"]))
    # The pieces are kept as a column of their own, so that a long chat is split once.
    return split.where(F.size("__turns") > 0).withColumn("learned", unescape(F.array_join(cut, ""))).drop("__turns")
