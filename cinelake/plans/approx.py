"""Approximate statistics that stay cheap at any scale.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which start in
a compact exact mode for small sets and grow to a fixed size, and which merge:
per-movie sketches are built where the ratings are, shuffled as one small
binary value per movie and task, and unioned per title.  Quantiles use
``percentile_approx`` with a rank error of 1/accuracy of the users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.joins import join_dimension
from cinelake.plans.summaries import known_titles, parsed_ratings
from cinelake.sources import lake

# log2 of the HLL register count: relative standard error about 1.04 / 2**(k/2),
# 0.8% at 14 and 0.4% at 16.
TITLE_SKETCH_LG_K = 14
TOTAL_SKETCH_LG_K = 16
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_users_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact votes and an estimate of distinct users per title and year."""
    per_movie = parsed_ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count("rating").alias("votes"), F.hll_sketch_agg("user_id", TITLE_SKETCH_LG_K).alias("users")
    )
    titles = known_titles(spark, data_dir).select("movie_id", "title", "year_of_release")
    per_title = join_dimension(per_movie, titles, "movie_id").groupBy("title", "year_of_release").agg(
        F.sum("votes").alias("votes_number"), F.hll_union_agg("users").alias("users")
    )
    return per_title.select(
        "title", "year_of_release", "votes_number", F.hll_sketch_estimate("users").alias("users_estimate")
    )


def approx_distinct_users_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of distinct raters over parsed and lake ratings, with exact rows."""
    users = parsed_ratings(spark, data_dir).select("user_id").unionByName(
        lake.lake_ratings(spark, data_dir).select("user_id")
    )
    sketch = users.agg(F.hll_sketch_agg("user_id", TOTAL_SKETCH_LG_K).alias("s"), F.count(F.lit(1)).alias("rows"))
    return sketch.select(F.hll_sketch_estimate("s").alias("users_estimate"), "rows")


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rows per user."""
    per_user = lake.lake_ratings(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    ps = [0.5, 0.9, 0.99]
    q = per_user.agg(F.percentile_approx("n", ps, QUANTILE_ACCURACY).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("count_at_p"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("count_at_p").cast("bigint"))


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least 1% of all lake rows, with their row counts.

    The per-movie counts come from a map-side partial aggregate, so they are
    exact at the cost of one small row per movie and task; the total is a
    scalar row count, so no task ever sees all movies at once.
    """
    rows = lake.lake_ratings(spark, data_dir)
    total = rows.count()
    per_movie = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return per_movie.where(F.col("rows_estimate") >= F.lit(HEAVY_HITTER_SHARE * total))


# Reference SQL (DuckDB): the exact counts this job reports.
HEAVY_HITTER_MOVIES_SQL = """
SELECT movie_id, count(*) AS rows_estimate FROM lake_ratings GROUP BY movie_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM lake_ratings)"""
