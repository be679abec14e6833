"""Drop lines that many documents repeat, but keep them in one document.

Lines are compared by the hash of their stripped, lower-cased text.  The hashes
found in enough documents are indexed by shard: a minimal perfect hash function
numbers a shard's hashes from 0 without storing them, and arrays under those
numbers hold a fingerprint, the count of documents and the document that keeps the
line.  That takes about 26 bytes a line.  The documents' hashes stream past their
shard's arrays; no task ever holds more than one shard and one batch.  A shard with
a line found everywhere has copies of its arrays, among which its lines are spread.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.storage import documents, stored

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
# Repeated lines per shard, about 5 MB of arrays.
SHARD_LINES = 200_000
# Lines that one copy of a shard's arrays looks up, about 50 MB of hashes.
PROBED_LINES = 2_000_000


def line_hash(line: bytes, min_characters: int = MIN_CHARACTERS) -> bytes | None:
    """Hash of the line's key; None if the key is too short to count.

    The key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    if len(line) < min_characters:
        return None
    key = line.strip().lower()
    if len(key) < min_characters or not key.isascii() and len(key.decode()) < min_characters:
        return None
    return xxhash.xxh3_128_digest(key)


@dataclass
class PerfectHash:
    """Numbers n distinct 128-bit hashes from 0 to n - 1, in about 3 bits each.

    Each level is a bit map.  A hash that is alone in its place gets the bit; those
    that collide go on to the next level.  The number is the rank of the bit.
    """

    levels: list[np.ndarray]

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (high ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31)) ^ low) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(30))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(high):
            size = 8 * (len(high) // 6 + 1)
            place = cls._place(high, low, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            rest = ~alone[place]
            high, low = high[rest], low[rest]
        return cls(levels)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each hash.  One that was not indexed gets -1 or any number."""
        found, base, waiting = np.full(len(high), -1), 0, np.arange(len(high))
        for level, bits in enumerate(self.levels):
            place = self._place(high[waiting], low[waiting], level, len(bits))
            hit = bits[place]
            found[waiting[hit]] = base + np.cumsum(bits)[place[hit]] - 1
            base, waiting = base + int(bits.sum()), waiting[~hit]
        return found


INDEX_COLUMNS = "shard int, levels array<binary>, fingerprints binary, counts binary, keepers binary"


def _build_shard(lines: pa.Table) -> pa.Table:
    """The perfect hash and arrays of one shard's repeated lines."""
    high, low = (lines.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
    index = PerfectHash.build(high, low)
    order = np.argsort(index.find(high, low))
    row = {
        "shard": lines.column("shard")[0].as_py(),
        "levels": [np.packbits(bits).tobytes() for bits in index.levels],
        "fingerprints": low[order].tobytes(),
        "counts": lines.column("n_docs").to_numpy()[order].astype(np.int64).tobytes(),
        "keepers": lines.column("keeper").to_numpy()[order].astype(np.int64).tobytes(),
    }
    types = [pa.int32(), pa.list_(pa.binary()), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))


def _hasher(min_characters: int):
    """Each document's distinct line hashes, as two whole numbers each."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text").to_pylist():
                own = {line_hash(line, min_characters) for line in text.split(b"\n")} - {None}
                counts.append(len(own))
                found += own
            pairs = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            ids = np.repeat(batch.column("id").to_numpy(), counts)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["id", "high", "low"])

    return hashes


def _prober(min_documents: int):
    """Look lines up in their shard's arrays, which come before the lines."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            first = pc.is_valid(batch.column("levels")).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(first | (np.diff(shards, prepend=shards[:1] - 1) != 0)) if len(shards) else []
            for start, end in zip(starts, [*starts[1:], len(shards)]):
                part = batch.slice(start, end - start)
                if part.column("levels")[0].is_valid:
                    row = part.slice(0, 1).to_pylist()[0]
                    levels = [np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in row["levels"]]
                    arrays = [np.frombuffer(row[c], t) for c, t in (("fingerprints", np.uint64), ("counts", np.int64), ("keepers", np.int64))]
                    shard, index, part = row["shard"], PerfectHash(levels), part.slice(1)
                if shard != shards[start] or not part.num_rows:
                    continue  # none of this shard's lines is repeated
                ids, high, low = (part.column(c).to_numpy() for c in ("id", "high", "low"))
                at = index.find(high.view(np.uint64), low.view(np.uint64))
                fingerprints, counts, keepers = arrays
                drop = (at >= 0) & (fingerprints[at] == low.view(np.uint64)) & (counts[at] >= min_documents) & (keepers[at] != ids)
                hashes = np.stack([high[drop], low[drop]], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ids[drop]), pa.array([h.tobytes() for h in hashes], pa.binary())], ["id", "line"])

    return probe


def _dropper(min_characters: int):
    """Rebuild the texts without the lines found."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, kept_texts = [], [], []
            for text, repeated in zip(batch.column("text").to_pylist(), batch.column("repeated").to_pylist()):
                lines = kept = text.split(b"\n")
                if repeated:
                    drop = set(repeated)
                    kept = [line for line in lines if line_hash(line, min_characters) not in drop]
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
                kept_texts.append(text if kept is lines else b"\n".join(kept))
            columns = [batch.column("row"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(kept_texts, pa.binary()).cast(pa.string())], ["row", "n_lines", "n_dropped", "kept"]
            )

    return rebuild


def drop_repeated_lines(
    docs: DataFrame,
    keep: Sequence[str] | None = None,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    probed_lines: int = PROBED_LINES,
) -> DataFrame:
    """Remove long lines held by ``min_documents`` or more, except in the largest id.

    Returns one row per input row: ``row``, a struct of the ``keep`` columns (all by
    default), ``n_lines``, ``n_dropped`` and ``kept``, the text that remains.

    Ids must be unique whole numbers.  A document without an id keeps its lines and
    counts for none.  Null and empty texts are one empty line.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text)
    lines = texts.where("id is not null").mapInArrow(_hasher(min_characters), "id long, high long, low long")
    counted = lines.groupBy("high", "low").agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
    repeated = stored(counted.where(F.col("n_docs") >= min_documents), "repeated-lines")

    # More shards than needed for memory let every task slot take part.
    shards = max(-(-repeated.count() // SHARD_LINES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    shard = F.pmod("high", F.lit(shards)).cast("int").alias("shard")
    index = stored(repeated.withColumn("shard", shard).groupBy("shard").applyInArrow(_build_shard, INDEX_COLUMNS), "line-index")
    # One row per shard with a line in many documents; there are fewer of them than shards.
    busy = repeated.groupBy(shard).agg(F.ceil(F.sum("n_docs") / probed_lines).cast("int").alias("copies")).where("copies > 1")
    busy = F.broadcast(stored(busy, "busy-shards"))
    copies = F.coalesce("copies", F.lit(1))
    arrays = index.join(busy, "shard", "left").withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1))).drop("copies")
    spread = F.pmod(F.xxhash64("id"), copies).cast("int").alias("copy")
    hashes = lines.select(shard, "id", "high", "low").join(busy, "shard", "left").select("shard", spread, "id", "high", "low")
    probes = arrays.unionByName(hashes, allowMissingColumns=True)
    in_order = probes.repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("levels").isNull())
    found = in_order.mapInArrow(_prober(min_documents), "id long, line binary")

    per_document = found.groupBy("id").agg(F.collect_list("line").alias("repeated"))
    row = F.struct(*[F.col(c) for c in (docs.columns if keep is None else keep)]).alias("row")
    rows = docs.select(row, F.col(id_col).cast("long").alias("id"), text).join(per_document, "id", "left").select("row", "text", "repeated")
    schema = rows.select("row", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"), F.lit("").alias("kept")).schema
    return rows.mapInArrow(_dropper(min_characters), schema)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines were dropped and a digest of what remains."""
    return drop_repeated_lines(documents(spark, data_dir), keep=["doc_id"]).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
