"""Reports over the typed lake ratings: volumes, audiences, repeats, nulls.

Every report aggregates by its key with Spark's partial (map-side)
aggregation, so a movie or user holding a large share of the rows is reduced
inside each task before the shuffle.  Distinct counts are planned by Spark as
two aggregations, the first keyed by (group, value), which spreads a hot group
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.ratings import day_of, decade, month_of
from cinelake.operators import ranking
from cinelake.operators.joins import join_dimension
from cinelake.operators.upsert import upsert_latest
from cinelake.plans.parsing import DECODED_TITLES_SQL
from cinelake.plans.summaries import known_titles
from cinelake.sources import lake
from cinelake.workspace import new_run

LAKE_COLUMNS = ("movie_id", "user_id", "rating", "date", "shard", "loaded_at")


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.lake_ratings(spark, data_dir)


def daily_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, votes and unrounded mean rating per calendar day."""
    rows = _lake(spark, data_dir).where(F.col("date").isNotNull())
    return rows.groupBy(day_of(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("rating").alias("votes"), F.avg("rating").alias("avg_rating")
    )


def monthly_votes_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes and mean rating per rating month and release decade."""
    rated = _lake(spark, data_dir).where(F.col("date").isNotNull() & F.col("rating").isNotNull())
    per_movie_month = rated.groupBy("movie_id", month_of(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("votes"), F.sum("rating").alias("rating_sum")
    )
    titles = known_titles(spark, data_dir).select("movie_id", decade(F.col("year_of_release")).alias("decade"))
    joined = join_dimension(per_movie_month, titles, "movie_id")
    grouped = joined.groupBy("month", "decade").agg(F.sum("votes").alias("votes"), F.sum("rating_sum").alias("s"))
    return grouped.select("month", "decade", "votes", (F.col("s") / F.col("votes")).alias("avg_rating"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, rows with each star value, with no rating and with any other value."""
    rating = F.col("rating")
    stars = [F.count_if(rating == k).alias(f"stars_{k}") for k in range(1, 6)]
    return _lake(spark, data_dir).groupBy("movie_id").agg(
        *stars,
        F.count_if(rating.isNull()).alias("no_rating"),
        F.count_if(rating.isNotNull() & ~rating.between(1, 5)).alias("other"),
    )


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie id: rows, votes, mean rating, distinct users, first and last date."""
    return _lake(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("votes"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("user_id").alias("users"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, votes, distinct movies, mean rating, first and last date."""
    return _lake(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("votes"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most rows, with their distinct movies.

    Rows per user are ranked first; distinct movies are then counted for the
    ten winners only, through a broadcast of those ten ids.
    """
    lake_rows = _lake(spark, data_dir)
    per_user = lake_rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    best = ranking.top_k(per_user, (F.col("rows").desc(), F.col("user_id").asc()), 10)
    movies = (
        lake_rows.select("user_id", "movie_id")
        .join(F.broadcast(best.select("user_id")), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count_distinct("movie_id").alias("movies"))
    )
    return best.join(F.broadcast(movies), "user_id").select("rank", "user_id", "rows", "movies")


def _latest_row(*fields: str):
    """max() of a struct: the latest by the fields in turn, nulls lowest."""
    return F.max(F.struct(*[F.col(f) for f in fields]))


def repeat_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie pairs on two or more rows, with first and last dates and the last rating."""
    grouped = _lake(spark, data_dir).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        _latest_row("loaded_at", "date", "rating").alias("latest"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "user_id", "movie_id", "rows", "first_date", "last_date", F.col("latest.rating").alias("last_rating")
    )


def lake_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct lake row (nulls equal to nulls) with its number of copies."""
    return _lake(spark, data_dir).groupBy(*LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def lake_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: rows, null ratings, null dates, exact repeats and distinct users."""
    copies = lake_dedup(spark, data_dir)
    n = F.col("copies")
    return copies.groupBy("shard").agg(
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("rating").isNull(), n)), F.lit(0)).cast("bigint").alias("null_ratings"),
        F.coalesce(F.sum(F.when(F.col("date").isNull(), n)), F.lit(0)).cast("bigint").alias("null_dates"),
        F.sum(n - 1).alias("repeated_rows"),
        F.count_distinct("user_id").alias("users"),
    )


MICROS_PER_DAY = 86_400_000_000


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating month: rows, rows loaded over 30 days late, and the worst delay in days."""
    rows = _lake(spark, data_dir).where(F.col("date").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("date"), F.col("loaded_at"))
    late = F.col("loaded_at") > F.col("date") + F.expr("INTERVAL 30 DAYS")
    return rows.groupBy(month_of(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.floor(delay / F.lit(MICROS_PER_DAY))).cast("bigint").alias("max_delay_days"),
    )


def user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the mean of (rating minus that movie's mean rating)."""
    rated = _lake(spark, data_dir).where(F.col("rating").isNotNull()).select("movie_id", "user_id", "rating")
    movie_mean = rated.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    joined = join_dimension(rated, movie_mean, "movie_id")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("votes"), F.avg(F.col("rating") - F.col("movie_mean")).alias("bias")
    )


def earliest_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three users to rate each movie, by their first date then user id."""
    rows = _lake(spark, data_dir).where(F.col("date").isNotNull())
    firsts = rows.groupBy("movie_id", "user_id").agg(F.min("date").alias("first_date"))
    ranked = ranking.top_k_per_group(
        firsts, ["movie_id"], (F.col("first_date").asc(), F.col("user_id").asc()), 3
    )
    return ranked.select("movie_id", "rank", "user_id", "first_date")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the lake_ratings view.

DAILY_VOTES_SQL = """
SELECT CAST(date AS DATE) AS day, count(*) AS rows, count(rating) AS votes, avg(rating) AS avg_rating
FROM lake_ratings WHERE date IS NOT NULL GROUP BY 1"""

RATING_HISTOGRAM_SQL = """
SELECT movie_id,
  count(*) FILTER (WHERE rating = 1) AS stars_1, count(*) FILTER (WHERE rating = 2) AS stars_2,
  count(*) FILTER (WHERE rating = 3) AS stars_3, count(*) FILTER (WHERE rating = 4) AS stars_4,
  count(*) FILTER (WHERE rating = 5) AS stars_5, count(*) FILTER (WHERE rating IS NULL) AS no_rating,
  count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) AS other
FROM lake_ratings GROUP BY movie_id"""

MOVIE_STATS_SQL = """
SELECT movie_id, count(*) AS rows, count(rating) AS votes, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS users, min(date) AS first_date, max(date) AS last_date
FROM lake_ratings GROUP BY movie_id"""

USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS rows, count(rating) AS votes, count(DISTINCT movie_id) AS movies,
       avg(rating) AS avg_rating, min(date) AS first_date, max(date) AS last_date
FROM lake_ratings GROUP BY user_id"""

TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id) AS INTEGER) AS rank, user_id, rows, movies
FROM (SELECT user_id, count(*) AS rows, count(DISTINCT movie_id) AS movies FROM lake_ratings GROUP BY user_id)
ORDER BY rows DESC, user_id LIMIT 10"""

REPEAT_RATERS_SQL = """
SELECT user_id, movie_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       arg_max_null(rating, (loaded_at, coalesce(date, TIMESTAMP '0001-01-01'),
                             coalesce(rating, -9223372036854775807))) AS last_rating
FROM lake_ratings GROUP BY user_id, movie_id HAVING count(*) >= 2"""

LAKE_DEDUP_SQL = """
SELECT movie_id, user_id, rating, date, shard, loaded_at, count(*) AS copies
FROM lake_ratings GROUP BY ALL"""

LAKE_NULL_REPORT_SQL = """
SELECT shard, count(*) AS rows, count(*) FILTER (WHERE rating IS NULL) AS null_ratings,
       count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) - count(DISTINCT (movie_id, user_id, rating, date, shard, loaded_at)) AS repeated_rows,
       count(DISTINCT user_id) AS users
FROM lake_ratings GROUP BY shard"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > date + INTERVAL 30 DAY) AS late_rows,
       CAST(max(floor(date_diff('microsecond', date, loaded_at) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM lake_ratings WHERE date IS NOT NULL GROUP BY 1"""

USER_BIAS_SQL = """
WITH rated AS (SELECT * FROM lake_ratings WHERE rating IS NOT NULL),
means AS (SELECT movie_id, avg(rating) AS m FROM rated GROUP BY movie_id)
SELECT user_id, count(*) AS votes, avg(rating - m) AS bias
FROM rated JOIN means USING (movie_id) GROUP BY user_id"""

EARLIEST_RATERS_SQL = """
SELECT movie_id, rank, user_id, first_date FROM (
  SELECT movie_id, user_id, first_date,
         CAST(row_number() OVER (PARTITION BY movie_id ORDER BY first_date, user_id) AS INTEGER) AS rank
  FROM (SELECT movie_id, user_id, min(date) AS first_date FROM lake_ratings
        WHERE date IS NOT NULL GROUP BY movie_id, user_id))
WHERE rank <= 3"""

MONTHLY_VOTES_BY_DECADE_SQL = f"""WITH {DECODED_TITLES_SQL}
SELECT CAST(date_trunc('month', l.date) AS DATE) AS month, t.year_of_release - t.year_of_release % 10 AS decade,
       count(*) AS votes, avg(l.rating) AS avg_rating
FROM lake_ratings l JOIN clean_titles t ON l.movie_id = t.movie_id
WHERE l.date IS NOT NULL AND l.rating IS NOT NULL GROUP BY 1, 2"""


# ---------------------------------------------------------------------------
# The current rating of each user and movie, kept as a keyed table.

CURRENT_KEYS = ("user_id", "movie_id")
# The winner is the latest load, then the latest date, then the highest rating.
CURRENT_ORDER = ("loaded_at", "date", "rating")
CURRENT_VALUES = ("rating", "date", "loaded_at")


def merge_current_ratings(spark: SparkSession, table: str, rows: DataFrame, staging_root: str) -> None:
    """Upsert lake rows into the keyed current-ratings table ``table``."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    upsert_latest(spark, table, rows, CURRENT_KEYS, CURRENT_ORDER, CURRENT_VALUES, staging_root, buckets)


def current_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and movie, the last loaded winning, as a keyed table."""
    run = new_run(spark, "current")
    table = run.table("current_user_ratings")
    merge_current_ratings(spark, table, _lake(spark, data_dir), run.child("staging"))
    return spark.table(table).select(*CURRENT_KEYS, *CURRENT_VALUES)


CURRENT_USER_RATINGS_SQL = """
SELECT user_id, movie_id, w.rating, w.date, w.loaded_at FROM (
  SELECT user_id, movie_id,
         arg_max({'rating': rating, 'date': date, 'loaded_at': loaded_at},
                 (loaded_at, coalesce(date, TIMESTAMP '0001-01-01'), coalesce(rating, -9223372036854775807))) AS w
  FROM lake_ratings GROUP BY user_id, movie_id)"""
