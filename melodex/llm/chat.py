"""Chat formatting: a dialogue seen from each participant's side.

For every participant, their turns become the assistant's and are trained on; everyone
else speaks as a named user. A dialogue is collected once, in parts of a bounded number
of turns, before it is rendered for each participant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers that a part of a dialogue spans; longer dialogues continue in further parts.
PART_TURNS = 256
#: The role whose turns instruct every participant and are nobody's own.
SYSTEM = "system"
START, END = "<|im_start|>", "<|im_end|>\n"


def _name(role: Column) -> Column:
    """A speaker's name on the header line: white space and the markers' angle brackets become underscores."""
    return F.regexp_replace(role, r"[\s<>|]+", "_")


def _header(role: Column, speaker: Column) -> Column:
    return (F.when(role == SYSTEM, "system").when(role == speaker, "assistant")
            .when(role.isNull(), "user").otherwise(F.concat(F.lit("user name="), _name(role))))


def rotate(turns: DataFrame) -> DataFrame:
    """``conv_id, speaker, part, text, mask, n_turns``: each dialogue of ``turns`` from each participant's side.

    ``turns`` has conv_id, turn, role and text. ``mask`` lists the (start, end) characters
    of ``text`` to train on: the speaker's own turns with their end marker. Turns with
    equal numbers are ordered by role and text; exact copies count once; a null text is
    empty. Markers inside a text are broken up by a space, so that it cannot end its turn.
    A turn without a role is an unnamed user's, and a dialogue of only such or system
    turns has no participant and no row. Null conversation ids form one dialogue.
    """
    key = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    said = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    once = turns.select("conv_id", key.alias("key"), "turn", "role", said.alias("said")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).alias("part")
    parts = (once.groupBy("conv_id", "key", part)
             .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "said"))).alias("turns")))
    speakers = (turns.where(F.col("role").isNotNull() & (F.col("role") != SYSTEM))
                .select(key.alias("key"), F.col("role").alias("speaker")).distinct())
    sides = parts.join(speakers, "key")
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), _header(t["role"], F.col("speaker")), F.lit("\n")).alias("head"),
        F.concat(t["said"], F.lit(END)).alias("body"), F.coalesce(t["role"] == F.col("speaker"), F.lit(False)).alias("own")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(so_far["mask"], own)).otherwise(so_far["mask"]).alias("mask"))

    return (sides.withColumn("pieces", pieces)
            .select("conv_id", "speaker", "part",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
                    F.aggregate("pieces", nothing, add)["mask"].alias("mask"), F.size("turns").alias("n_turns")))


def rotated_dialogues(spark, sf_dir: str) -> DataFrame:
    """Every conversation once for each of its participants, ready to train on that participant's turns."""
    return rotate(spark.read.parquet(f"{sf_dir}/conversations.parquet").select("conv_id", "turn", "role", "text"))
