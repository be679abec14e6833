"""Compress vectors into short codes, with codebooks learnt in exact integers.

Vectors become integers and are cut into equal parts.  Each part is replaced by the
number of the nearest entry of that part's codebook.  All distances are exact 64-bit
integers, so a result doesn't depend on the order of work or on the machine: the
numbers are broken into limbs small enough for float64 matrix products to be exact,
and the products of the limbs are put together again as integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.batches import join_classes
from cinelake.llm.storage import stored
from cinelake.sources.lake import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
ROWS_AT_ONCE = 4096


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as limbs of ``bits`` bits, the lowest first; the last one carries the sign."""
    out = []
    while x.size and max(-int(x.min()), int(x.max())) >> bits:
        out.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*out, x.astype(np.float64)]


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Dot products of the integer rows of ``x`` with those of ``y``, exact if they fit 64 bits."""
    bits = (53 - max(1, x.shape[1]).bit_length()) // 2
    total = np.zeros((len(x), len(y)), np.int64)
    for i, a in enumerate(_limbs(x, bits)):
        for j, b in enumerate(_limbs(y, bits)):
            if bits * (i + j) < 64:
                total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(x: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest codebook entry of each row, and its squared distance."""
    distances = (x * x).sum(axis=1)[:, None] - 2 * exact_products(x, codebook) + (codebook * codebook).sum(axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(x)), nearest]


def _cut(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of batches with their vectors as an array of rows, parts and positions."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            yield rows, rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, parts, -1)


def _summer(codebooks: np.ndarray) -> Callable:
    """Per part and entry, the sum of the vectors' parts nearest to it, and their number."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for _, vectors in _cut(batches, parts):
            for part in range(parts):
                nearest, _ = nearest_entries(vectors[:, part], codebooks[part])
                np.add.at(sums[part, :, :width], nearest, vectors[:, part])
                sums[part, :, width] += np.bincount(nearest, minlength=entries)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

    return add


def _encoder(codebooks: np.ndarray) -> Callable:
    parts = len(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _cut(batches, parts):
            found = [nearest_entries(vectors[:, part], codebooks[part]) for part in range(parts)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            columns = [rows.column("id"), rows.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])

    return encode


def encode_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, position).

    A component x becomes floor(scale * x).  Every codebook starts as that part of the
    ``entries`` smallest ids (at most 256, all if there are fewer) and takes ``rounds``
    steps of k-means; an entry that nothing is nearest to stays as it is.

    Returns ``id``, ``label`` (as text), ``code`` (one byte for each part), ``error``
    (squared distance to the coded vector) and ``label_error`` (its sum over equal
    labels, null ones together).  Left out are rows without an id, null vectors, those
    with null or non-finite components, and those whose length is no multiple of
    ``parts`` or not that of the smallest id's vector.  Repeated rows count each time.
    An empty table gives no rows and empty codebooks.  Squared lengths must fit 64 bits.
    """
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & (F.size("vector") % parts == 0) & F.forall("vector", usable))
    whole = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    first = whole.orderBy("id", "vector").limit(entries).collect()
    length = len(first[0].vector) if first else parts
    codebooks = np.array([r.vector for r in first if len(r.vector) == length], np.int64).reshape(-1, parts, length // parts)
    codebooks = np.ascontiguousarray(codebooks.transpose(1, 0, 2))
    if not first:
        return rows.select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error")), codebooks

    whole = stored(whole.where(F.size("vector") == length), "integer-vectors")
    for _ in range(rounds):
        sums = np.zeros((*codebooks.shape[:2], length // parts + 1), np.int64)
        # A row for each number in the codebooks, whatever the size of the table.
        for cell, total in whole.mapInArrow(_summer(codebooks), "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
            sums.ravel()[cell] = total
        counts = sums[:, :, -1:]
        codebooks = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)

    coded = whole.mapInArrow(_encoder(codebooks), "id long, label string, code binary, error long")
    coded = stored(coded.withColumn("label_key", F.coalesce(F.concat(F.lit("="), "label"), F.lit(""))), "vector-codes")
    per_label = coded.groupBy("label_key").agg(F.sum("error").alias("label_error"), F.count("*").alias("members"))
    return join_classes(coded, stored(per_label, "label-errors"), "label_key").select("id", "label", "code", "error", "label_error"), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and coding error, with a checksum of the codebooks."""
    coded, codebooks = encode_vectors(read_table(spark, data_dir, "embeddings"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
