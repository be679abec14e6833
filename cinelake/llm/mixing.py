"""Mix sources to target weights by repeating or skipping whole documents.

Each source gets a target number of words.  A document of a source with target
rate ``r`` is taken ``floor(r)`` times, and once more with a probability equal to
the rest.  Independent draws would scatter the totals, so the draws depend on each
other (the pivotal method): a random transfer of expected words between two documents
leaves one of them decided and the other with what remains.  Documents are paired
within blocks of similar size; each block leaves one undecided document, and these
meet again in blocks of blocks, a reduction tree that ends with one pool per source.
One block of every size waits for that pool, which goes from long to short documents,
so the last one, which is rounded, is short.  A source's total thus misses its target by
about one short document, however many documents it has.

Everything is a DataFrame expression.  Random numbers are hashes of the documents
they decide about, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import documents, stored
from cinelake.operators.joins import broadcast_if_bounded

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"
# Documents pooled in one task step.  Sources split into as many blocks as needed.
BLOCK = 128
# Sources times size bands held in a broadcast; more of them are joined by a shuffle.
MAX_BROADCAST_STRATA = 200_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's target: ``share`` of all words by weight, at most ``most`` times its size.

    ``sizes`` has one row per source (``source``, ``source_size``).  Weights repeat
    over the sources in code-point order, null last.  What capped sources cannot
    take is shared among the others by weight, which amounts to one common level
    of words per weight.  With the sources in the order in which they reach their
    caps, that is the highest of the levels found by capping ever more of them.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighted = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    capped = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("most").over(capped), F.lit(0.0))) / F.sum("weight").over(rest)
    target = F.least("most", F.max("level").over(everything) * F.col("weight"))
    return weighted.withColumn("level", level).select("source", "source_size", target.alias("target"))


def _chance(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on ``parts``."""
    return F.pmod(F.xxhash64(*parts, F.lit("mix")), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _pool(state: Column, unit: Column) -> Column:
    """Move expected words between the undecided document and the next; one of the two is decided."""
    held = state["held"]
    # Words that the held document can gain from the other, and those it can lose to it.
    room, stock = (1 - held["chance"]) * held["size"], held["chance"] * held["size"]
    other_room, other_stock = (1 - unit["chance"]) * unit["size"], unit["chance"] * unit["size"]
    gain, loss = F.least(room, other_stock), F.least(stock, other_room)
    gains = _chance(held["row"], unit["row"]) * (gain + loss) < loss
    next_holds = F.when(gains, room <= other_stock).otherwise(stock <= other_room)
    moved = F.when(gains, gain).otherwise(-loss)

    def field(name: str, holder: bool) -> Column:
        return F.when(next_holds == F.lit(holder), unit[name]).otherwise(held[name]).alias(name)

    left = F.when(next_holds, unit["chance"] - moved / unit["size"]).otherwise(held["chance"] + moved / held["size"])
    extra = (gains == next_holds).cast("int")  # the held one is full after a gain, the next one after a loss
    return F.struct(
        F.struct(*[field(c, True) for c in ("order", "size", "row")], F.greatest(F.lit(0.0), F.least(F.lit(1.0), left)).alias("chance")).alias("held"),
        F.concat(state["decided"], F.array(F.struct(field("size", False), field("row", False), extra.alias("extra")))).alias("decided"),
    )


def _settle(units: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decide all but one document of every block, from long to short ones."""
    row_type = units.schema["unit"].dataType["row"].dataType.simpleString()
    none_decided = F.array().cast(f"array<struct<size:bigint,row:{row_type},extra:int>>")
    block = F.array_sort(F.collect_list("unit"))
    first = F.struct(F.element_at("block", 1).alias("held"), none_decided.alias("decided"))
    rest = F.slice("block", 2, F.greatest(F.size("block") - 1, F.lit(0)))
    folded = units.groupBy(*keys).agg(block.alias("block")).select(*keys, F.aggregate(rest, first, _pool).alias("state"))
    return stored(folded.select(*keys, "state.*"), "mix-blocks")


def _decided(settled: DataFrame, keys: Sequence[str]) -> DataFrame:
    return settled.select(*keys, F.explode("decided").alias("one"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_copies: int = MOST_COPIES,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per input row: the id, ``source``, ``size`` (words),
    ``source_size`` and ``target`` (words of its source), ``copies``.

    A null source is a source of its own, the last.  Null and empty texts have no
    words.  Repeated rows and null ids are drawn like any other row.  An empty
    table gives an empty mix.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size")).withColumn(
            "band", F.floor(4 * F.log2(F.col("size") + 1))
        ),
        "mix-sizes",
    )
    bands = sized.groupBy("source", "band").agg(F.count("*").alias("rows"), F.sum("size").alias("band_size"))
    targets = source_targets(bands.groupBy("source").agg(F.sum("band_size").alias("source_size")), weights, share, most_copies)
    strata = stored(
        bands.alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select("b.source", "band", "source_size", "target", F.ceil(F.col("rows") / BLOCK).alias("blocks")),
        "mix-strata",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    small = broadcast_if_bounded(strata, MAX_BROADCAST_STRATA)
    per_source = ["source", "source_size", "target", "whole"]
    order = F.struct((-F.col("size")).alias("length"), F.xxhash64("id", F.lit("order")).alias("tie"))
    unit = F.struct(order.alias("order"), "size", F.struct("id").alias("row"), (rate - F.floor(rate)).alias("chance"))
    units = (
        sized.alias("d")
        .join(small.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.band") == F.col("s.band")))
        .select(
            "d.source", "source_size", "target", F.floor(rate).alias("whole"), "d.band",
            F.pmod(F.xxhash64("id", "size", F.lit("block")), F.col("blocks")).alias("block_no"), unit.alias("unit"),
        )
    )
    columns = [*per_source, F.col("one.row.id").alias("id"), F.col("one.size").alias("size")]
    drawn = (_chance(F.col("one.row")) < F.col("one.chance")).cast("int").alias("extra")
    # Documents without words change no total, so each is drawn by itself.
    mix = units.where("unit.size = 0").select(*per_source, F.col("unit").alias("one")).select(*columns, drawn)
    units = units.where("unit.size > 0")
    waiting = units.where("block_no = 0").select(*per_source, "unit")
    units = units.where("block_no > 0")
    blocks = strata.agg(F.max("blocks")).first()[0] or 0
    while blocks > 1:
        settled = _settle(units, [*per_source, "band", "block_no"])
        mix = mix.unionByName(_decided(settled, per_source).select(*columns, "one.extra"))
        blocks = -(-blocks // BLOCK)
        units = settled.select(*per_source, "band", F.floor(F.col("block_no") / BLOCK).alias("block_no"), F.col("held").alias("unit"))
    settled = _settle(waiting.unionByName(units.select(*per_source, "unit")), per_source)
    mix = mix.unionByName(_decided(settled, per_source).select(*columns, "one.extra"))
    # Rounding each source's last document, not drawing it, halves the most that a total can miss.
    last = settled.select(*per_source, F.col("held").alias("one"))
    mix = mix.unionByName(last.select(*columns, (F.col("one.chance") >= 0.5).cast("int").alias("extra")))
    return mix.select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that a 3:1:2 mix of the sources takes of it."""
    mix = mix_sources(documents(spark, data_dir))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
