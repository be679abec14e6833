"""Cut a corpus into contiguous shards of equal bytes.

The rows are put in one global order by range partitioning.  Each partition adds
up its own sizes; the partitions' totals then give every partition its offset.
A row's place among all bytes decides its shard, so no task sees more than its
own partition and the shards differ by no more than about one document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinelake.llm.storage import documents, stored

SHARDS = 24
# Bytes counted for a document besides its text (its length prefix in a shard).
ROW_BYTES = 8


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number a partition's rows and add up the sizes before each."""
    part, rows, total = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        n = batch.num_rows
        sums = total + np.cumsum(batch.column("size").to_numpy())
        columns = [
            *batch.columns[:2],
            pa.array(np.full(n, part), pa.int64()),
            pa.array(np.arange(rows, rows + n), pa.int64()),
            pa.array(sums - batch.column("size").to_numpy(), pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["row", "size", "part", "place", "bytes_before"])
        rows, total = rows + n, int(sums[-1]) if n else total


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    keep: Sequence[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Give every document a shard from 0 to ``shards`` - 1 and a slot in it.

    Returns one row per input row: ``row``, a struct of the ``keep`` columns (all
    by default), ``size`` (UTF-8 bytes of the text plus 8), ``shard`` and
    ``slot`` (0, 1, 2, ... within the shard).  The order is that of the texts'
    hashes, then ids: equal texts are neighbours, and a shard is a fair sample of
    the corpus.  Copies that fill more than a shard run on into the next.

    A null text counts as empty.  Null ids and repeated rows are placed like any
    other row.  With fewer documents than shards, some shards stay empty.
    """
    row = F.struct(*[F.col(c) for c in (docs.columns if keep is None else keep)])
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + ROW_BYTES
    sized = docs.select(row.alias("row"), size.alias("size"), F.xxhash64(text_col).alias("copy"), F.col(id_col).alias("id"))
    ordered = sized.repartitionByRange("copy", "id").sortWithinPartitions("copy", "id").select("row", "size")
    counters = [StructField(name, LongType()) for name in ("part", "place", "bytes_before")]
    schema = StructType([*ordered.schema.fields, *counters])
    placed = stored(ordered.mapInArrow(_running_totals, schema), "shard-places")

    # One row per partition, so this window and its broadcast stay small.
    parts = placed.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("first_row"),
        F.sum("part_bytes").over(everything).alias("all_bytes"),
    )
    middle = 2 * (F.col("first_byte") + F.col("bytes_before")) + F.col("size")
    cut = placed.join(F.broadcast(offsets), "part").select(
        "row",
        "size",
        F.floor(middle.cast("decimal(38,0)") * shards / (2 * F.col("all_bytes"))).cast("int").alias("shard"),
        (F.col("first_row") + F.col("place")).alias("place"),
    )
    firsts = cut.groupBy("shard").agg(F.min("place").alias("first_place"))  # at most one row per shard
    return cut.join(F.broadcast(firsts), "shard").select(
        "row", "size", "shard", (F.col("place") - F.col("first_place")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with shards of nearly equal bytes."""
    docs = documents(spark, data_dir).select(
        "doc_id", "text", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs, keep=["doc_id", "text_crc32"]).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
