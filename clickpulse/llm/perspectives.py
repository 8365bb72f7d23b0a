"""Chat transcripts from every participant's point of view.

For each participant the dialogue is written with that speaker as the
assistant and all others as named users, with a mask over what the assistant
says.  Only masked characters are meant to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SPANS = "array<struct<start:bigint,end:bigint>>"


def rotate(turns: DataFrame, *, part_turns: int = 256, setting: str = "system") -> DataFrame:
    """One row for each dialogue, participant and part.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    Returns ``conv_id``, ``speaker``, ``part`` (``turn`` divided by
    ``part_turns``, so that long dialogues are never gathered whole),
    ``n_turns`` (turns of the part), ``text``, and ``mask``: spans of characters in ``text``, end
    exclusive, that hold the speaker's words and the closing mark.

    Turns of the speaker ``setting`` set the scene: they take part in every
    view and have none of their own.  Those of the first part that has any also
    open every later part, so that no part lacks its setting.  A null speaker is called ``unknown``, a
    null text is empty, and turns without a number come first, in part 0.
    Repeated rows are repeated turns.  A dialogue with the setting alone has no
    view.  Marks inside a text are broken up, so no text can open a turn.
    """
    who = F.coalesce("role", F.lit("unknown"))
    said = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|", "< |")
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("bigint")
    rows = turns.select("conv_id", part.alias("part"), F.struct("turn", who.alias("who"), said.alias("said")).alias("said"))
    speakers = rows.where(F.col("said.who") != setting).select("conv_id", F.col("said.who").alias("speaker")).distinct()
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    scenes = rows.where(F.col("said.who") == setting).groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    scenes = scenes.groupBy("conv_id").agg(F.min(F.struct("part", "turns")).alias("scene"))
    views = parts.alias("p").join(speakers.alias("s"), F.expr("p.conv_id <=> s.conv_id")).join(scenes.alias("o"), F.expr("p.conv_id <=> o.conv_id"), "left")
    shown = F.when(F.col("scene.part") < F.col("p.part"), F.concat("scene.turns", "p.turns")).otherwise(F.col("p.turns"))
    views = views.select("p.conv_id", "s.speaker", "p.part", F.size("p.turns").cast("long").alias("n_turns"), shown.alias("turns"))
    pieces = F.transform("turns", lambda t: _render(t, F.col("speaker"), setting))
    views = views.select("conv_id", "speaker", "part", "n_turns", pieces.alias("pieces"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(piece["own"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
    mask = F.aggregate("pieces", start, add, lambda s: s["spans"])
    return views.select("conv_id", "speaker", "part", "n_turns", text.alias("text"), mask.alias("mask"))


def _render(turn: Column, speaker: Column, setting: str) -> Column:
    """A turn's heading, its body with the closing mark, and whether the speaker says it."""
    own = turn["who"] == speaker
    name = F.when(own, "assistant").when(turn["who"] == setting, "system").otherwise(F.concat(F.lit("user name="), F.regexp_replace(turn["who"], r"[\s<>|]", "_")))
    head = F.concat(F.lit(OPEN), name, F.lit("\n"))
    return F.struct(head.alias("head"), F.concat(turn["said"], F.lit(CLOSE)).alias("body"), own.alias("own"))
