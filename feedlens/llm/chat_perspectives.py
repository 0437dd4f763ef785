"""Dialogues seen from each participant's side, in built-in DataFrame functions only.

A dialogue of several speakers gives one training example for each of them:
that speaker's turns are the assistant's and are learnt from, everyone else is
a named user. A rendering is a row for each turn, in order, so that a dialogue
of any length stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",)) -> DataFrame:
    """``(conv_id, assistant, turn, segment, learn_from, learn_to, learn)`` for every participant and turn.

    Joined in the order of ``turn``, the segments of one (``conv_id``,
    ``assistant``) are the whole dialogue. ``learn`` marks the assistant's own
    turns; characters ``learn_from`` to ``learn_to`` of those segments are their
    targets, the text and the end mark. ``narrators`` speak to all and are no
    participants. A NULL role is a user without a name, a NULL text is an empty
    turn, rows of a NULL ``conv_id`` are one dialogue, and repeated rows repeat.
    """
    said = turns.select("conv_id", "turn", F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    speakers = said.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*narrators)) \
        .select(F.col("conv_id").alias("__conv"), F.col("speaker").alias("assistant")).distinct()
    seen = said.join(speakers, F.col("conv_id").eqNullSafe(F.col("__conv")))
    own = F.coalesce(F.col("speaker") == F.col("assistant"), F.lit(False))
    head = F.when(own, "assistant").when(F.col("speaker").isin(*narrators), F.col("speaker")) \
        .when(F.col("speaker").isNull(), "user").otherwise(F.concat(F.lit("user name="), "speaker"))
    opening = F.concat(F.lit("<|im_start|>"), head, F.lit("\n"))
    segment = F.concat(opening, "text", F.lit("<|im_end|>\n"))
    return seen.select(
        "conv_id", "assistant", "turn", segment.alias("segment"),
        F.when(own, F.length(opening)).alias("learn_from"), F.when(own, F.length(segment) - 1).alias("learn_to"),
        own.alias("learn"))
