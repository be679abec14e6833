"""Ingest block-format rating files continuously as they land in a folder.

The file source picks up new files and records which ones each micro-batch
took in the checkpoint, so after a stop the query resumes with the next
unread file: none is lost or read twice.  A file is never split between
micro-batches, so block keys (scoped to one file) stay within a batch.  Each
batch numbers its lines by split, parses them with the batch rules and
writes ratings and rejects under its batch id; a replayed batch overwrites
its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources import blocks
from cinelake.sources.text_files import number_lines, with_file_split, with_scan_sequence
from cinelake.streaming.lake_streams import run_until_caught_up

INGESTED_COLUMNS = ("file_name", "line_no", "movie_id", "user_id", "rating", "date", "shard")
REJECT_COLUMNS = ("file_name", "line_no", "line", "reason")


def ingest_rating_files(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Parse every new rating file under ``source`` into ``<root>/ratings`` and ``<root>/rejects``."""
    text = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch).text(source)
    tagged = with_file_split(text)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(with_scan_sequence(batch), f"{root}/_lines/batch_id={batch_id}").withColumn("line_id", F.lit(None).cast("bigint"))
        labelled = blocks.label_rating_lines(lines)
        keep = labelled.where(F.col("outcome").isin(blocks.RATING, blocks.REJECT))
        stage = f"{root}/_stage/batch_id={batch_id}"
        keep.select(*INGESTED_COLUMNS, "line", "reason", "outcome").write.mode("overwrite").parquet(stage)
        staged = spark.read.parquet(stage)
        staged.where(F.col("outcome") == blocks.RATING).select(*INGESTED_COLUMNS).write.mode("overwrite").parquet(
            f"{root}/ratings/batch_id={batch_id}"
        )
        staged.where(F.col("outcome") == blocks.REJECT).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(
            f"{root}/rejects/batch_id={batch_id}"
        )

    run_until_caught_up(tagged.writeStream.foreachBatch(process), checkpoint)


def ingested_ratings(spark: SparkSession, root: str) -> DataFrame:
    """All rating rows ingested so far."""
    return spark.read.parquet(f"{root}/ratings").select(*INGESTED_COLUMNS)
