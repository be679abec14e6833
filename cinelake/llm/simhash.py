"""Link documents whose SimHash fingerprints differ in few bits (an exact comparison).

A fingerprint has 64 bits, each the majority of that bit in the hashes of all
shingles.  Equal fingerprints are one class.  The classes are sorted into tiles by
the number of ones in each quarter of the fingerprint, and tiles are compared pair by
pair with exclusive-or and bit counts.  One changed bit changes one of those numbers
by one, so a pair of tiles whose numbers differ by more than the radius holds no link
and is never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.batches import join_classes, text_slices
from cinelake.llm.near_duplicates import connected_components
from cinelake.llm.storage import documents, stored

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
# Fingerprints of a tile, about; 16 bytes each.  Full cells are cut into several tiles.
TILE = 2048
QUARTERS = 4
# Ones of a quarter (0 to 16) are a digit of this base, with room for the radius around it.
BASE = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's runs of ``width`` words, ASCII letters lower-cased.

    Repeated runs count each time.  A text of fewer words is one run; a text without
    words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    run = min(width, len(words))
    shingles = (line[a : b - 1] for a, b in zip(starts, ends[run - 1 :]))
    n = len(words) - run + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), ">u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        ones += np.unpackbits(hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _signer(width: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = [fingerprint(text.as_py(), width) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "print"])

    return sign


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same ids: each id with the smallest of its group."""
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def _comparer(radius: int) -> Callable:
    def lists(batch: pa.RecordBatch, name: str) -> list[np.ndarray]:
        column = batch.column(name)
        values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        return [values[i:j] for i, j in zip(ends, ends[1:])]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = [], []
            for x, x_ids, y, y_ids in zip(*(lists(batch, c) for c in ("a_prints", "a_ids", "b_prints", "b_ids"))):
                links = []
                for i in range(0, len(x), 256):
                    # Unsigned, as the bits of a negative number would be counted without its sign.
                    differing = np.bitwise_count((x[i : i + 256, None] ^ y).view(np.uint64))
                    near, other = np.nonzero(differing <= radius)
                    links.append((x_ids[i + near], y_ids[other]))
                a, b = (np.concatenate(side) for side in zip(*links))
                if (a != b).any():
                    a, b = spanning_links(a, b)
                    first.append(a)
                    second.append(b)
            if first:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(first)), pa.array(np.concatenate(second))], ["a", "b"])

    return compare


def _cell(fingerprints: Column) -> Column:
    """The numbers of ones in the quarters of a fingerprint, as the digits of one number."""
    digits = [F.bit_count(F.shiftright(fingerprints, 16 * q).bitwiseAND(0xFFFF)) * BASE**q for q in range(QUARTERS)]
    return sum(digits[1:], digits[0]).cast("long")


def _near_cells(radius: int) -> list[int]:
    """What to add to a cell's number for each cell within the radius, one of each two opposite ones."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    return [sum(d * BASE**q for q, d in enumerate(s)) for s in steps if s >= (0,) * QUARTERS]


def similar_fingerprints(classes: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (``a``, ``b``) that connect all classes whose fingerprints differ in ``radius`` bits or fewer.

    ``classes`` has an ``id`` for each distinct fingerprint ``print``.  A group of close
    fingerprints gives about one link for each of its members and pair of tiles, not one
    for each pair of members.
    """
    placed = classes.select("id", "print", _cell(F.col("print")).alias("cell"))
    # At most 17 ** 4 cells exist, so this broadcast is bounded.
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    cut = placed.join(F.broadcast(cells), "cell").withColumn("tile", F.pmod(F.xxhash64("print"), "tiles"))
    members = F.collect_list(F.struct("print", "id"))
    tiles = stored(
        cut.groupBy("cell", "tile").agg(members.alias("members")).select("cell", "tile", F.col("members.print").alias("prints"), F.col("members.id").alias("ids")),
        "tiles",
    )
    near = F.explode(F.array(*[F.lit(step).cast("long") for step in _near_cells(radius)]))
    left = tiles.select(near.alias("step"), F.col("cell").alias("a_cell"), F.col("tile").alias("a_tile"), F.col("prints").alias("a_prints"), F.col("ids").alias("a_ids"))
    right = tiles.select("cell", "tile", F.col("prints").alias("b_prints"), F.col("ids").alias("b_ids"))
    pairs = left.join(right, F.col("a_cell") + F.col("step") == F.col("cell")).where("step != 0 or a_tile <= tile")
    return pairs.select("a_prints", "a_ids", "b_prints", "b_ids").mapInArrow(_comparer(radius), "a long, b long")


def simhash_components(
    docs: DataFrame, radius: int = RADIUS, width: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text", tile: int = TILE
) -> DataFrame:
    """Group documents linked by fingerprints that differ in ``radius`` bits or fewer.

    Returns ``id``, ``print`` (the fingerprint as a signed 64-bit number) and
    ``component_id``, the smallest id reachable over links.  Texts are read whole, however
    long.  Null and empty texts have fingerprint 0 and are linked like any other.  Ids must
    be unique whole numbers; exactly repeated rows each get the same result, and rows without
    an id are left out.  An empty table gives no rows.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(_signer(width), "id long, print long"), "fingerprints")
    classes = stored(signed.groupBy("print").agg(F.min("id").alias("id"), F.count("*").alias("members")), "classes")
    groups = connected_components(similar_fingerprints(classes, radius, tile))
    components = classes.join(groups, "id", "left").select("print", "members", F.coalesce("component", "id").alias("component_id"))
    return join_classes(signed, stored(components, "components"), "print").select("id", "print", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = simhash_components(documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
