"""Render dialogues of several speakers once from each speaker's point of view.

In a speaker's rendering that speaker is the assistant, everyone else is a user with a name, and system
messages stay. Only the assistant's messages, with their end marks, are trained on.

The result has one row for each message of a rendering, with its place in the rendering's whole text. A dialogue
of ten thousand turns or speakers is therefore rendered like any other, and no task holds one: messages are numbered
over all tasks, and texts are placed by running totals in blocks. ``whole_renderings`` joins the rows of dialogues that
fit a training window.

Defined results: messages are ordered by turn, then speaker and text, those without a turn last, and repeated rows
count once; a null role is a speaker called ``unknown``; a null text is empty; messages without a conversation form
one; a dialogue of system messages only gives no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.operators.scans import blocked_scan
from lifetable.operators.splits import positions

SYSTEM = "system"
UNKNOWN = "unknown"
START, END = "<|im_start|>", "<|im_end|>"
BROKEN_MARK = "<| im_"  # what a text's own start and end marks become
BLOCK = 65_536  # messages whose places one task adds up


def rotate_perspectives(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """(conv_id, speaker, position, start, text, trained_start, trained_end) for each message and speaker of its dialogue.

    ``conversations`` has conv_id, turn, role and text. ``position`` counts a dialogue's messages from 0. ``start`` is
    where the row's text begins in the whole rendering and the trained span lies, in code points; it is null for
    messages of others.
    """
    role = F.regexp_replace(F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit(UNKNOWN)), r"\s+|<\|", "_")
    body = F.concat(F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit(BROKEN_MARK)), F.lit(END))
    dialogue = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))  # never null, so that it joins
    messages = conversations.select("conv_id", dialogue.alias("dialogue"), "turn", role.alias("name"), body.alias("body")).distinct()
    messages = positions(messages, ["dialogue"], [F.col("turn").asc_nulls_last(), "name", "body"]).withColumnRenamed("pos", "position")
    speakers = messages.filter(F.col("name") != SYSTEM).select("dialogue", F.col("name").alias("speaker")).distinct()

    own = F.col("name") == F.col("speaker")
    shown = F.when(F.col("name") == SYSTEM, SYSTEM).when(own, "assistant").otherwise(F.concat(F.lit("user name="), "name"))
    views = messages.select("dialogue", "position", "name", F.length("body").alias("size")).join(speakers, "dialogue")
    views = views.withColumn("head", F.concat(F.lit(START), shown, F.lit("\n")))
    views = views.withColumn("length", F.length("head") + F.col("size") + 1).drop("name", "size")
    placed = blocked_scan(views, ["dialogue", "speaker"], "position", {"start": (F.sum, "length")}, block, own=False)

    start = F.coalesce("start", F.lit(0)).cast("bigint")
    trained = start + F.length("head")
    return placed.join(messages, ["dialogue", "position"]).select(
        "conv_id", "speaker", "position", start.alias("start"), F.concat("head", "body", F.lit("\n")).alias("text"),
        F.when(own, trained).alias("trained_start"), F.when(own, trained + F.length("body")).alias("trained_end"),
    )


def whole_renderings(rows: DataFrame, max_length: int) -> DataFrame:
    """(conv_id, speaker, text, trained) of the renderings of at most ``max_length`` code points; ``trained`` lists spans."""
    by = ["conv_id", "speaker"]
    # Sizes come first, so that only texts that fit are gathered.
    sizes = rows.groupBy(*by).agg(F.max(F.col("start") + F.length("text")).alias("_size")).filter(F.col("_size") <= max_length)
    fits = rows.alias("r").join(sizes.alias("s"), F.col("r.conv_id").eqNullSafe(F.col("s.conv_id")) & (F.col("r.speaker") == F.col("s.speaker")), "left_semi")
    message = F.struct("position", "text", F.col("trained_start").alias("start"), F.col("trained_end").alias("end"))
    spans = F.transform(F.filter("_m", lambda m: m["start"].isNotNull()), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    return fits.groupBy(*by).agg(F.array_sort(F.collect_list(message)).alias("_m")).select(*by, F.array_join("_m.text", "").alias("text"), spans.alias("trained"))
