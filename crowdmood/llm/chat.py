"""Chat transcripts for training, from trees of replies.

Every message names the one it answers.  Self-joins that double their reach
each time find every message's way to the root, so a branch of n messages
takes log n joins.  The best branches of a tree are chosen by the mean score of
their messages, and each is written as one conversation.  All of it is
DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Strings that steer a model, here or in other templates.  In a message they are taken apart.
CONTROLS = (TURN, SAYS, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def _inside(controls: tuple[str, ...], taken: str) -> str:
    """A pattern for ``taken`` after the first character of a control string and before backslashes and its rest."""
    return "|".join(rf"(?<={re.escape(c[0])}){taken}(?=\\*{re.escape(c[1:])})" for c in controls)


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more where there are some already."""
    return F.regexp_replace(text, _inside(CONTROLS, ""), r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _inside(CONTROLS, r"\\"), "")


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """(tree, leaf, node, place): the messages of each tree's ``best`` root-to-leaf paths, from place 0 on.

    ``messages`` has tree, node, parent (null: a root) and score (null: zero).
    Paths are ranked by mean score, then by leaf.  Messages without a tree or
    node, and those whose parents never lead to a root, are left out; of rows
    with one tree and node, one counts.
    """
    known = messages.where("tree is not null and node is not null").groupBy("tree", "node").agg(
        F.min(F.struct("parent", F.coalesce("score", F.lit(0.0)).alias("score"))).alias("m"))
    jump = cut_lineage(known.select("tree", "node", F.col("m.parent").alias("up"), F.lit(1).cast("long").alias("steps"), F.col("m.score").alias("total")))
    jumps, left = [jump], jump.where("up is not null").count()
    for _ in range(left.bit_length()):
        if not left:
            break
        further = jump.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("total").alias("add"))
        # Messages that have reached their root stay as they are.  A reply to a missing message never does.
        on = jump.where("up is not null").join(further, ["tree", "up"], "left").select(
            "tree", "node", F.when(F.col("more").isNull(), F.col("up")).otherwise(F.col("next")).alias("up"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), (F.col("total") + F.coalesce("add", F.lit(0.0))).alias("total"))
        jump = cut_lineage(jump.where("up is null").unionByName(on))
        jumps.append(jump)
        left = jump.where("up is not null").count()
    leaves = jump.where("up is null").join(known.select("tree", F.col("m.parent").alias("node")).distinct(), ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "node"))
    path = leaves.withColumn("rank", rank).where(F.col("rank") <= best).select("tree", F.col("node").alias("leaf"), "node", (F.col("steps") - 1).alias("place"))
    for k, jump in enumerate(jumps[:-1]):
        above = path.join(jump.where("up is not null").select("tree", "node", "up"), ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("place") - 2 ** k).alias("place"))
        path = cut_lineage(path.unionByName(above))
    return path


def transcripts(messages: DataFrame, best: int = 1, learned: str = "assistant") -> DataFrame:
    """(tree, leaf, n_turns, transcript, loss): each chosen path as one conversation.

    ``messages`` has tree, node, parent, score, role and text; a null role or text
    is empty.  ``loss`` lists start and end, in characters of the transcript, of
    what messages by ``learned`` say, which is what a model should learn.
    """
    said = messages.groupBy("tree", "node").agg(F.min(F.struct(*(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))).alias("m"))
    turns = branches(messages, best).join(said, ["tree", "node"]).select("tree", "leaf", "place", "m.role", escape(F.col("m.text")).alias("text"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    turns = turns.select("*", head.alias("head"), F.concat(head, "text", F.lit(END)).alias("turn"))
    before = F.sum(F.length("turn")).over(Window.partitionBy("tree", "leaf").orderBy("place")) - F.length("turn") + F.length("head")
    span = F.when(F.col("role") == learned, F.struct(before.alias("start"), (before + F.length("text")).alias("end")))
    turns = turns.select("tree", "leaf", F.struct("place", "turn", span.alias("span")).alias("t"))
    whole = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return whole.select("tree", "leaf", F.size("t").cast("long").alias("n_turns"), F.array_join("t.turn", "").alias("transcript"),
                        F.filter("t.span", lambda s: s.isNotNull()).alias("loss"))


def read_turns(transcript: Column) -> Column:
    """The turns of a transcript: an array of role and text as they were given."""
    turns = F.filter(F.split(transcript, re.escape(END)), lambda t: t != "")
    halves = F.transform(turns, lambda t: F.split(t, re.escape(SAYS)))
    return F.transform(halves, lambda h: F.struct(unescape(F.substr(h[0], F.lit(len(TURN) + 1))).alias("role"), unescape(h[1]).alias("text")))


def read_loss(transcript: Column, loss: Column) -> Column:
    """The texts that a model should learn, as they were given."""
    return F.transform(loss, lambda s: unescape(F.substr(transcript, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))


def threads(rows: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees without branches, in the order of their turns."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = rows.select(F.col("conv_id").alias("tree"), place.alias("node"), "role", "text")
    return rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))
