"""Ratings over time and between sources: version history and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators.upsert import upsert_latest
from cinelake.plans.parsing import LABELLED_LINES_SQL
from cinelake.plans.summaries import parsed_ratings
from cinelake.sources import lake
from cinelake.workspace import new_run

PAIR = ("user_id", "movie_id")


def extend_rating_history(spark: SparkSession, table: str, rows: DataFrame, staging_root: str) -> None:
    """Add lake rows to the history table ``table``, created on first use.

    The table keeps the winning row of each user, movie and load time: the latest
    date, then the highest rating.  Loads may thus arrive in any order, or twice.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    upsert_latest(spark, table, rows, (*PAIR, "loaded_at"), ("date", "rating"), ("date", "rating"), staging_root, buckets)


def rating_versions(loads: DataFrame) -> DataFrame:
    """One row per stretch of time in which a pair's rating stays the same, oldest first."""
    in_time = Window.partitionBy(*PAIR).orderBy("loaded_at")
    changed = (F.row_number().over(in_time) == 1) | ~F.col("rating").eqNullSafe(F.lag("rating").over(in_time))
    return loads.withColumn("changed", changed).where("changed").select(
        *PAIR,
        F.row_number().over(in_time).alias("version"),
        "rating",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"),
    )


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating a user gave a movie, with the time it was in force."""
    run = new_run(spark, "history")
    table = run.table("rating_history")
    extend_rating_history(spark, table, lake.lake_ratings(spark, data_dir), run.child("staging"))
    return rating_versions(spark.table(table))


def reconcile_rating_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie, user and day in the rating text or the lake, and how the two differ.

    ``same`` means that both hold the same distinct ratings, however often.  Rows are
    counted per rating first, so repeats are reduced before they are shuffled.
    """
    key = ["movie_id", "user_id", "day"]
    columns = ["movie_id", "user_id", F.to_date("date").alias("day"), "rating"]
    text = parsed_ratings(spark, data_dir).select(*columns, F.lit(1).alias("text"), F.lit(0).alias("lake"))
    stored = lake.lake_ratings(spark, data_dir).select(*columns, F.lit(0).alias("text"), F.lit(1).alias("lake"))
    per_rating = text.unionByName(stored).groupBy(*key, "rating").agg(F.sum("text").alias("text"), F.sum("lake").alias("lake"))
    rows = per_rating.groupBy(*key).agg(
        F.sum("text").alias("text_rows"),
        F.sum("lake").alias("lake_rows"),
        F.bool_and((F.col("text") > 0) & (F.col("lake") > 0)).alias("agree"),
    )
    outcome = F.when(F.col("lake_rows") == 0, "text_only").when(F.col("text_rows") == 0, "lake_only")
    return rows.select(*key, "text_rows", "lake_rows", outcome.when(F.col("agree"), "same").otherwise("changed").alias("outcome"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

RATING_HISTORY_SQL = """
WITH loads AS (
  SELECT user_id, movie_id, loaded_at,
         arg_max_null(rating, (coalesce(date, TIMESTAMP '0001-01-01'), coalesce(rating, -9223372036854775807))) AS rating
  FROM lake_ratings GROUP BY user_id, movie_id, loaded_at),
steps AS (
  SELECT *, row_number() OVER pair AS step, lag(rating) OVER pair AS earlier
  FROM loads WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY loaded_at))
SELECT user_id, movie_id, CAST(row_number() OVER pair AS INTEGER) AS version, rating,
       loaded_at AS valid_from, lead(loaded_at) OVER pair AS valid_to
FROM steps WHERE step = 1 OR rating IS DISTINCT FROM earlier
WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY loaded_at)"""

RECONCILED_SOURCES_SQL = f"""WITH {LABELLED_LINES_SQL},
sides AS (
  SELECT movie_id, user_id, CAST(date AS DATE) AS day, count(*) AS n,
         list_sort(list(DISTINCT coalesce(CAST(rating AS VARCHAR), 'none'))) AS ratings, 'text' AS side
  FROM parsed GROUP BY 1, 2, 3
  UNION ALL
  SELECT movie_id, user_id, CAST(date AS DATE), count(*),
         list_sort(list(DISTINCT coalesce(CAST(rating AS VARCHAR), 'none'))), 'lake'
  FROM lake_ratings GROUP BY 1, 2, 3)
SELECT movie_id, user_id, day,
       CAST(coalesce(sum(n) FILTER (WHERE side = 'text'), 0) AS BIGINT) AS text_rows,
       CAST(coalesce(sum(n) FILTER (WHERE side = 'lake'), 0) AS BIGINT) AS lake_rows,
       CASE WHEN count(*) = 2 THEN CASE WHEN min(ratings) = max(ratings) THEN 'same' ELSE 'changed' END
            ELSE min(side) || '_only' END AS outcome
FROM sides GROUP BY movie_id, user_id, day"""
