"""Named Parquet tables in a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_LINES = "rating_lines"
TITLE_LINES = "title_lines"
LAKE_RATINGS = "lake_ratings"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder; Parquet gives pushdown and pruning."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATING_LINES)


def title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TITLE_LINES)


def lake_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LAKE_RATINGS)
