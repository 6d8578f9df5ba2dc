"""Dialogues of several speakers rendered for training, once from each speaker's side.

In each rendering one participant speaks as the assistant and is the one to learn from; all others
are users with their names.  System turns are no participant's and stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(text: Column) -> Column:
    """Text in which the markers that begin and end a turn are no markers any more."""
    return F.replace(text, F.lit("<|im_"), F.lit("<\\|im_"))


def render_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    system_speakers: tuple[str, ...] = ("system",),
    turns_per_part: int = 256,
) -> DataFrame:
    """One row per conversation, participant and part.

    Columns: the conversation, ``assistant`` (whose side it is), ``part`` (turn numbers divided by
    ``turns_per_part``, so that a very long dialogue never meets in one row), ``n_turns``, ``text``
    and ``learn``: start and end of the assistant's words in ``text``, in characters.

    Turns stand in the order of their numbers, ties in that of speaker and text; those without a
    number come first.  Exact repeats of a turn count once.  A null text is an empty turn, a turn
    without a speaker an unnamed user's.  Turns without a conversation belong to no dialogue and are
    left out, as are conversations in which only the system speaks.  Turn markers within a text or a
    name get a backslash, and line breaks in a name become blanks, so that nobody can forge a turn.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.col(speaker).cast("string").alias("speaker"),
        _plain(F.coalesce(F.col(text), F.lit(""))).alias("text"),
    ).where(F.col("conversation").isNotNull())
    participants = rows.where(~F.col("speaker").isin(*system_speakers)).select(
        "conversation", F.col("speaker").alias("assistant")
    ).distinct()
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).cast("long")
    parts = rows.groupBy("conversation", part.alias("part")).agg(
        F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-(1 << 62))).alias("turn"), F.coalesce("speaker", F.lit("")).alias("speaker"), "text"))).alias("turns")
    )

    def head(one: Column) -> Column:
        role = (
            F.when(one["speaker"] == F.col("assistant"), "assistant")
            .when(one["speaker"].isin(*system_speakers), "system")
            .when(one["speaker"] == "", "user")
            .otherwise(F.concat(F.lit("user name="), F.translate(_plain(one["speaker"]), "\r\n", "  ")))
        )
        return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))

    def add_turn(state: Column, one: Column) -> Column:
        start = state["length"] + F.length(one["head"])
        end = start + F.length(one["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + len("<|im_end|>\n")).alias("length"),
            F.when(one["learn"], F.concat(state["learn"], span)).otherwise(state["learn"]).alias("learn"),
        )

    rendered = participants.join(parts, "conversation").withColumn(
        "turns",
        F.transform(
            "turns",
            lambda one: F.struct(head(one).alias("head"), one["text"].alias("text"), (one["speaker"] == F.col("assistant")).alias("learn")),
        ),
    )
    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("learn"))
    return rendered.select(
        F.col("conversation").alias(conversation),
        "assistant",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda one: F.concat(one["head"], one["text"], F.lit("<|im_end|>\n"))), "").alias("text"),
        F.aggregate("turns", start, add_turn)["learn"].alias("learn"),
    )
