"""Dialogues rendered from every participant's side.

A conversation of several people holds as many training samples as it has
participants: in each, one of them is the assistant, whose words the model
learns, and the others are users called by name. Long conversations are
rendered in parts of ``PART_TURNS`` turns, so no row grows without bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 64
SYSTEM = "system"
_START, _END = "<|im_start|>", "<|im_end|>\n"


def _unmarked(text: Column) -> Column:
    """Text in which no mark can begin."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _header(speaker: Column, perspective: Column) -> Column:
    name = F.regexp_replace(_unmarked(speaker), r"[\n\r\x0B\f\x85\u2028\u2029]", " ")
    return F.concat(F.lit(_START), F.when(speaker == SYSTEM, SYSTEM).when(speaker == perspective, "assistant")
                    .otherwise(F.concat(F.lit("user name="), name)), F.lit("\n"))


def perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                 speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation, participant and part: conv_id, perspective, part, text and learned.

    ``text`` is the rendered dialogue and ``learned`` lists the spans (start,
    length, in characters from 0) that the participant says, each with its
    end mark. System turns are rendered as such and take no side. Marks
    inside a turn's text or speaker's name are broken up, and line breaks in
    names become spaces, so that neither can forge a turn.

    Turns are in order of their number, then speaker and text; turns without
    a number come in a part of their own, numbered -1. A null speaker is
    called ``unknown`` and a null text is empty. Rows without a conversation
    are left out, repeated rows are rendered again, and a conversation of
    system turns only has no participants and gives no row.
    """
    text = _unmarked(F.coalesce(F.col(text_col), F.lit("")))
    said = turns.where(F.col(conversation_col).isNotNull()).select(
        F.col(conversation_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"), text.alias("said"))
    people = said.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).cast("long")
    parts = (said.join(people, "conv_id")
             .groupBy("conv_id", "perspective", part.alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns")))

    start = F.struct(F.lit("").alias("text"), F.expr("array_repeat(struct(0 as start, 0 as length), 0)").alias("learned"))

    def rendered(done: Column, turn: Column) -> Column:
        header = _header(turn["speaker"], F.col("perspective"))
        body = F.concat(turn["said"], F.lit(_END))
        span = F.struct((F.length(done["text"]) + F.length(header)).alias("start"), F.length(body).alias("length"))
        return F.struct(
            F.concat(done["text"], header, body).alias("text"),
            F.when(turn["speaker"] == F.col("perspective"), F.array_append(done["learned"], span))
            .otherwise(done["learned"]).alias("learned"))

    return parts.select("conv_id", "perspective", "part", F.aggregate("turns", start, rendered).alias("r")).select(
        "conv_id", "perspective", "part", "r.text", "r.learned")
