"""Render conversations for training, once from every speaker's point of view.

A dialogue of several parties teaches more than one role.  For each participant the
dialogue is written with that speaker as the assistant and all others as named
users, and only the assistant's words are marked for the loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinelake.llm.storage import stored
from cinelake.operators.joins import broadcast_if_bounded
from cinelake.sources.lake import read_table

# Turns rendered together.  A longer dialogue goes on in a further part, so that no
# conversation, however long, has to fit into one text.
PART_TURNS = 256
UNNAMED = "unknown"
# Characters of a text that help to order turns with equal numbers; its hash does the rest.
ORDERED_CHARS = 100


def _count_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each conversation's turns within a partition; ``key`` changes where a new one starts."""
    partition, last, turns = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys = batch.column("key").to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        lengths = np.diff(starts, append=n)
        place = np.arange(n) - np.repeat(starts, lengths)
        if keys[0] == last:
            place[: lengths[0]] += turns
        last, turns = keys[-1], int(place[-1]) + 1
        columns = [*batch.columns[:3], pa.array(np.full(n, partition), pa.int64()), pa.array(place, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "speaker", "text", "partition", "place"])


def _numbered(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation 0, 1, 2, ... in a new column ``number``.

    All turns are put in one order by range partitioning, so a conversation may span
    many partitions; each then starts from the turns that it has in earlier ones.
    """
    # Equal turns can change places, so their row numbers may spread them over partitions.
    ties = [F.substring("text", 1, ORDERED_CHARS).alias("start"), F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row")]
    keyed = turns.select("conv_id", "speaker", "text", F.xxhash64("conv_id").alias("key"), "turn", *ties)
    order = ["conv_id", "turn", "speaker", "start", "hash", "row"]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "speaker", "text", "key")
    schema = StructType([*ordered.schema.fields[:3], StructField("partition", LongType()), StructField("place", LongType())])
    placed = stored(ordered.mapInArrow(_count_turns, schema), "turns")

    earlier = Window.partitionBy("conv_id").orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("conv_id", "partition").agg(F.count("*").alias("turns"))
    # Only the first conversation of a partition can have begun before it.
    begun = counts.select(F.col("conv_id").alias("begun_id"), F.col("partition").alias("begun_in"), F.sum("turns").over(earlier).alias("before"))
    same = (F.col("partition") == F.col("begun_in")) & F.col("conv_id").eqNullSafe(F.col("begun_id"))
    return placed.join(F.broadcast(begun.where("before is not null")), same, "left").select(
        "conv_id", "speaker", "text", (F.col("place") + F.coalesce("before", F.lit(0))).alias("number")
    )


def render_perspectives(
    turns: DataFrame, part_turns: int = PART_TURNS, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation, part and participant.

    Returns ``conv_id``, ``part`` (from 0), ``participant``, ``text`` (the dialogue with
    ``<|im_start|>`` and ``<|im_end|>`` around each turn) and ``trained``, the character
    spans of the participant's own words.

    System turns set the scene; ``system`` is no participant.  Every participant gets
    every part, also those in which they are silent (``trained`` is empty there), so
    the parts make up the whole dialogue.  Parts are cut by the count of turns, not by
    their numbers.  The system turns that open a dialogue, as far as they are in its
    first part, are repeated at the start of each later part.

    A null speaker is called ``unknown``, a null text is empty, and turns without a
    number come first.  Turns with equal numbers are ordered by speaker and the start
    of the text.  Turns with a null conversation are one dialogue.
    """
    speaker = F.coalesce(F.col(speaker_col), F.lit(UNNAMED)).alias("speaker")
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    numbered = _numbered(turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), speaker, text))
    numbered = numbered.withColumn("part", F.floor(F.col("number") / part_turns))

    # Dialogues of several parts, with the number of the first turn that isn't a system turn.
    spoken = F.min(F.when(F.col("speaker") != "system", F.col("number"))).alias("spoken")
    lengths = numbered.groupBy(F.col("conv_id").alias("long_id")).agg(F.max("part").alias("last_part"), spoken)
    long = broadcast_if_bounded(stored(lengths.where("last_part > 0"), "long-dialogues"))
    in_long = numbered.join(long, F.col("conv_id").eqNullSafe(F.col("long_id")))
    scene = in_long.where("part = 0 and speaker = 'system' and (spoken is null or number < spoken)")
    repeated = scene.withColumn("part", F.explode(F.sequence(F.lit(1).cast("bigint"), "last_part"))).select(*numbered.columns)
    everyone = in_long.where("speaker != 'system'").select("long_id", F.col("speaker").alias("member")).distinct()
    everyone = broadcast_if_bounded(stored(everyone, "participants"))

    turn = F.struct("number", "speaker", "text")
    dialogues = numbered.unionByName(repeated).groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    speakers = F.array_sort(F.array_distinct(F.transform("turns", lambda t: t["speaker"])))
    present = F.when(F.col("member").isNotNull(), F.array("member")).otherwise(F.filter(speakers, lambda s: s != "system"))
    met = dialogues.join(everyone, F.col("conv_id").eqNullSafe(F.col("long_id")), "left")
    seen = met.withColumn("participant", F.explode(present))

    def opening(t):
        role = F.when(t["speaker"] == F.col("participant"), "assistant").when(t["speaker"] == "system", "system")
        return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.concat(F.lit("user name="), t["speaker"])), F.lit("\n"))

    closing = F.lit("<|im_end|>\n")
    text = F.array_join(F.transform("turns", lambda t: F.concat(opening(t), t["text"], closing)), "")

    def mark(state, t):
        start = state["at"] + F.length(opening(t))
        end = start + F.length(t["text"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + F.length(closing)).alias("at"),
            F.when(t["speaker"] == F.col("participant"), F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return seen.select("conv_id", "part", "participant", text.alias("text"), F.aggregate("turns", nothing, mark)["spans"].alias("trained"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from each participant's point of view."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))
