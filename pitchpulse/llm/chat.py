"""Reply trees formatted as training conversations.

A reply tree holds messages that name the message they answer. Iterative
self-joins double the distance that each message sees towards its root, so a
tree of depth d takes about log2(d) joins. They give every branch its length and
score; the best branches are then unfolded by the same distances and written as
one conversation each.

The written form is ``<|role|>``, a line feed, the text, ``</s>`` and a line feed
for each turn. Control strings of this and other common templates inside a text
are escaped as character references, which ``unescaped`` reverses exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.session import checkpoint_ready

TURN_END = "</s>\n"
_REFERENCES = {"<": "&lt;", "[": "&#91;", "|": "&#124;"}


def escaped(text: Column) -> Column:
    """Text in which no control string is left: <s>, </s>, <|...|>, <<SYS>>, <</SYS>>, [INST], [/INST]."""
    text = F.regexp_replace(text, r"&(?=(?:amp|lt|#91|#124);)", "&amp;")
    text = F.regexp_replace(text, r"<(?=\||/?s>|</?SYS>>)", "&lt;")
    return F.regexp_replace(text, r"\[(?=/?INST\])", "&#91;")


def unescaped(text: Column) -> Column:
    for char, reference in _REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(char))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def as_reply_tree(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees in which each turn answers the one before.

    Turns with equal or null numbers follow each other by role and text, so
    every row stays a turn of its own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return rows.select("conv_id", "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def _branches(messages: DataFrame, top: int) -> tuple[DataFrame, list[DataFrame]]:
    """The best leaves of each tree, and the table of steps upwards for each distance 1, 2, 4, ..."""
    known = messages.select(F.col("conv_id").alias("_c"), F.col("message_id").alias("_m"))
    here = (F.col("conv_id") == F.col("_c")) & (F.col("up") == F.col("_m"))
    above = messages.select(
        "conv_id", "message_id", F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("depth")
    )
    above = above.join(known, here, "left").select("conv_id", "message_id", F.col("_m").alias("up"), "total", "depth").checkpoint()
    steps = []
    while True:
        step = above.where(F.col("up").isNotNull()).select("conv_id", "message_id", "up")
        if step.isEmpty():
            break
        steps.append(step)
        if len(steps) > 62:
            raise ValueError("replies form a cycle")
        higher = above.select(
            F.col("conv_id").alias("_c"), F.col("message_id").alias("_m"), F.col("up").alias("_up"),
            F.col("total").alias("_total"), F.col("depth").alias("_depth"),
        )
        above = above.join(higher, here, "left").select(
            "conv_id", "message_id", F.col("_up").alias("up"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
        ).checkpoint()
    leaves = above.select("conv_id", "message_id", F.col("total").alias("branch_score"), "depth")
    if steps:
        answered = steps[0].select("conv_id", F.col("up").alias("message_id")).distinct()
        leaves = leaves.join(answered, ["conv_id", "message_id"], "left_anti")
    best = Window.partitionBy("conv_id").orderBy(F.desc("branch_score"), F.desc("depth"), "message_id")
    return leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= top), steps


def format_branches(messages: DataFrame, top: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The ``top`` highest-scoring root-to-leaf paths of each tree, each as one conversation.

    ``messages`` has conv_id, message_id (unique in its tree), parent_id, role,
    text and score; a branch scores the sum over its messages, and ties go to
    the longer branch, then to the smaller leaf id. A message whose parent is
    null or missing is a root. Null roles and texts are empty, null scores 0;
    other columns are not read and an empty table gives an empty one.

    Returns conv_id, branch (from 1), branch_score, ``formatted`` and
    ``segments``: the formatted text in pieces, with ``loss`` true for what a
    model trains on, which is the text of ``trained_role`` alone.
    """
    checkpoint_ready(messages.sparkSession)
    leaves, steps = _branches(messages, top)
    path = leaves.select("conv_id", "branch", "branch_score", "message_id", F.lit(0).cast("long").alias("distance"))
    for level, step in enumerate(steps):
        higher = path.join(step, ["conv_id", "message_id"]).select(
            "conv_id", "branch", "branch_score", F.col("up").alias("message_id"), (F.col("distance") + (1 << level)).alias("distance")
        )
        path = path.unionByName(higher).checkpoint()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    begin = F.concat(F.lit("<|"), F.replace(escaped(role), F.lit("|"), F.lit(_REFERENCES["|"])), F.lit("|>\n"))
    turn = F.array(piece(begin, F.lit(False)), piece(escaped(text), role == trained_role), piece(F.lit(TURN_END), F.lit(False)))
    turns = path.join(messages.select("conv_id", "message_id", turn.alias("turn")), ["conv_id", "message_id"])
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("distance")).alias("place"), "turn")))
    written = turns.groupBy("conv_id", "branch", "branch_score").agg(F.flatten(F.transform(ordered, lambda t: t["turn"])).alias("segments"))
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return written.select("conv_id", "branch", "branch_score", formatted.alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as they were before formatting."""
    parts = F.filter(F.split(formatted, TURN_END), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "|>\n", 1)
        text = F.substring(part, F.length(role) + 4, F.length(part))
        return F.struct(unescaped(F.substring(role, F.lit(3), F.length(role))).alias("role"), unescaped(text).alias("text"))

    return F.transform(parts, turn)


def trained_text(segments: Column) -> Column:
    """All text that a model trains on, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def format_digests(turns: DataFrame) -> DataFrame:
    """Each conversation's turns and trained text, read back from its formatted form, as counts and digests."""
    written = format_branches(as_reply_tree(turns)).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = trained_text(F.col("segments"))
    return written.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
