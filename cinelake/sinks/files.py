"""File outputs: headerless CSV shards and named Parquet datasets.

Paths are Hadoop URIs, so any filesystem the cluster reaches (HDFS, S3, GCS,
a local disk in tests) can hold them.  Every write replaces earlier output at
the same location.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATING_FIELDS = ("movie_id", "user_id", "rating", "date")


def csv_line(df: DataFrame) -> DataFrame:
    """The rating as ``movie_id,user_id,rating,yyyy-MM-dd``: no quotes, no spaces."""
    return df.select(
        "shard",
        F.concat_ws(
            ",",
            F.col("movie_id").cast("string"),
            F.col("user_id").cast("string"),
            F.col("rating").cast("string"),
            F.date_format(F.col("date"), "yyyy-MM-dd"),
        ).alias("csv_line"),
    )


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as newline-ended text, replacing ``path``."""
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def write_shard_csv(ratings: DataFrame, paths: Mapping[int, str]) -> None:
    """Write each shard's ratings as headerless CSV text to ``paths[shard]``.

    ``ratings`` should be cheap to re-read (a staged Parquet dataset), since
    each shard is one filtered write.
    """
    lines = csv_line(ratings)
    for shard, path in sorted(paths.items()):
        write_text_lines(lines.where(F.col("shard") == shard).select("csv_line"), path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet dataset, replacing earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


def publish_datasets(datasets: Mapping[str, DataFrame], root: str, prefix: str) -> dict[str, str]:
    """Write each named DataFrame to ``<root>/<prefix>/<name>``; return the paths."""
    paths = {}
    for name, df in datasets.items():
        path = f"{root.rstrip('/')}/{prefix.strip('/')}/{name}"
        write_parquet(df, path)
        paths[name] = path
    return paths


def read_back_counts(spark: SparkSession, paths: Mapping[str, str], label: str = "name") -> DataFrame:
    """One row per dataset with its row count read back from its location."""
    rows = [(name, spark.read.parquet(path).count()) for name, path in sorted(paths.items())]
    return spark.createDataFrame(rows, f"{label} string, rows bigint")
