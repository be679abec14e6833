"""Corpus tables in a data folder, and intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm.batches import SLICE_BYTES
from cinelake.sources.lake import read_table
from cinelake.workspace import session_settings, shared_root

# Session settings while a table is written.  By default a batch for Python holds 10,000
# rows of any size, and executors keep the buffers of the largest one.
WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name under the session's shared checkpoint folder."""
    return f"{shared_root(spark)}/llm/{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet to shared storage and read them back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    what was decided once (partition bounds, random choices) stays decided.  Nothing
    needs the shuffle files after that, so Spark drops them at once; otherwise those of
    a whole job would pile up on the executors' disks.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    with session_settings(spark, WHILE_WRITING):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
