"""Raw text files as numbered lines, read in parallel by file split.

A DataFrame has no row order, but within one split the text reader emits
lines in file order and ``monotonically_increasing_id`` (taken right after
the scan, before any shuffle) increases along them.  The tagged lines are stored
first: a second scan of the text might cut the files at other places, for example
after the cluster was resized.  Then a small table with one
row per (file, split) holds each split's line count; a running sum over the
splits of a file, ordered by split offset, gives the number of lines before
each split.  A line's number is that offset plus its place in the split.
Nothing ever gathers a whole file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators.joins import join_dimension
from cinelake.workspace import new_run


def with_file_split(text: DataFrame) -> DataFrame:
    """A text scan's lines with their file path and split offset (batch or stream)."""
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
    )


def with_scan_sequence(lines: DataFrame) -> DataFrame:
    """Add ``seq``, increasing along each split; apply before any shuffle."""
    return lines.withColumn("seq", F.monotonically_increasing_id())


def with_split_position(text: DataFrame) -> DataFrame:
    """Tag a batch text scan's rows with file path, split offset and scan sequence."""
    return with_scan_sequence(with_file_split(text))


def number_lines(tagged: DataFrame, folder: str) -> DataFrame:
    """``file_name``, ``line_no`` (1-based) and ``line`` for tagged text rows.

    The rows are read once and stored in ``folder``, replacing what it holds.
    """
    tagged.write.mode("overwrite").parquet(folder)
    tagged = tagged.sparkSession.read.schema(tagged.schema).parquet(folder)
    splits = tagged.groupBy("file_path", "split").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")
    )
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # The name is cut from the path here, once for each split and not for each line.
    offsets = splits.select(
        "file_path",
        "split",
        "first_seq",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
    )
    # One row per split, so the lines stay where they are read.
    numbered = join_dimension(tagged, offsets, ["file_path", "split"])
    return numbered.select(
        "file_name",
        (F.col("before") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )


def read_text_lines(spark: SparkSession, paths: str | list[str], folder: str | None = None) -> DataFrame:
    """Numbered lines of text files; lines end at '\\n' only, so a CR stays in the line.

    The scanned lines are stored in ``folder``, or in a new run folder.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    return number_lines(with_split_position(text), folder or new_run(spark, "lines").child("scanned"))
