"""Catalog tables: full rebuilds, external tables, partitioned shard tables,
and write-once warehouse targets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sinks.handover import hand_over
from cinelake.workspace import new_run


def overwrite_table(df: DataFrame, name: str) -> None:
    """Store ``df`` as table ``name``, replacing any earlier table of that name."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def create_table_once(df: DataFrame, name: str | None, fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` to a new table; fail, leaving any existing table unchanged.

    ``name`` is a table of Spark's catalog.  For a warehouse connector leave it None and
    name the remote table in the connector's ``options``: the catalog doesn't know the
    remote tables.  The rows are then handed over with a check of their values.
    """
    if name is None:
        hand_over(df, fmt, options, new_run(df.sparkSession, "handover").path)
    else:
        df.write.format(fmt).options(**options).mode("errorifexists").saveAsTable(name)


def register_external_tables(
    spark: SparkSession, paths: Mapping[str, str], database: str, prefix: str = "external_"
) -> list[str]:
    """Expose each Parquet dataset as unmanaged table ``<database>.<prefix><name>``.

    The table points at the files (nothing is copied) and takes its schema
    from them; dropping the table leaves the files.  A re-run replaces the
    table definitions.
    """
    names = []
    for name, path in sorted(paths.items()):
        table = f"{database}.{prefix}{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet")
        names.append(table)
    return names


def write_day_partitioned(
    ratings: DataFrame, name: str, partitions: int, day: str = "day", cluster: str = "movie_id"
) -> None:
    """Replace table ``name`` with ``ratings`` partitioned by calendar day of ``date``.

    Rows are range-partitioned on (day, movie_id, user_id): every task
    writes one sorted run per day it covers, a popular movie on a busy day is
    split over several tasks, and each file is ascending by ``movie_id``.
    """
    laid_out = (
        ratings.withColumn(day, F.to_date(F.col("date")))
        .repartitionByRange(partitions, day, cluster, "user_id")
        .sortWithinPartitions(day, cluster)
    )
    laid_out.write.mode("overwrite").format("parquet").partitionBy(day).saveAsTable(name)
