"""Time series over the lake: running totals, moving windows, gaps, cohorts.

Each job first reduces rows to one per (entity, day) or (entity, month), so
the windows that follow sort at most a few thousand calendar rows per movie or
user, however many ratings a popular movie has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.ratings import day_of, month_of
from cinelake.sources import lake


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = lake.lake_ratings(spark, data_dir)
    return rows.where(F.col("date").isNotNull() & F.col("rating").isNotNull())


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rated(spark, data_dir).groupBy("movie_id", day_of(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("votes"), F.sum("rating").alias("rating_sum")
    )


def cumulative_votes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and rating day: that day's votes and the running total."""
    w = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _daily(spark, data_dir).select(
        "movie_id", "day", "votes", F.sum("votes").over(w).alias("cumulative_votes")
    )


def moving_avg_rating_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and rating day: votes and mean over that day and the 29 before."""
    w = Window.partitionBy("movie_id").orderBy(F.unix_date(F.col("day"))).rangeBetween(-29, 0)
    daily = _daily(spark, data_dir)
    votes = F.sum("votes").over(w)
    return daily.select(
        "movie_id", "day", votes.alias("window_votes"), (F.sum("rating_sum").over(w) / votes).alias("window_avg")
    )


def user_rating_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct rating days and the longest pause between two of them."""
    rows = lake.lake_ratings(spark, data_dir).where(F.col("date").isNotNull())
    days = rows.select("user_id", day_of(F.col("date")).alias("day")).distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff(F.col("day"), F.lag("day").over(w)))
    return gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_days"), F.max("gap").cast("int").alias("max_gap_days")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by first rating month, and how many are active in each later month."""
    rows = lake.lake_ratings(spark, data_dir).where(F.col("date").isNotNull())
    months = rows.select("user_id", month_of(F.col("date")).alias("month")).distinct()
    # A user's months are at most the calendar span: a small window per user.
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    tagged = months.withColumn("cohort", cohort).withColumn(
        "months_since", F.months_between(F.col("month"), F.col("cohort")).cast("int")
    )
    grouped = tagged.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return grouped.select("cohort", "months_since", "active_users", size.alias("cohort_size"))


def movie_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and month: votes, mean rating and change from the previous calendar month."""
    monthly = _rated(spark, data_dir).groupBy("movie_id", month_of(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("votes"), F.avg("rating").alias("avg_rating")
    )
    w = Window.partitionBy("movie_id").orderBy("month")
    previous = F.when(
        F.lag("month").over(w) == F.add_months(F.col("month"), -1), F.lag("votes").over(w)
    ).otherwise(F.lit(0))
    return monthly.select("movie_id", "month", "votes", "avg_rating", (F.col("votes") - previous).alias("votes_change"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the lake_ratings view.

_DAILY = """WITH daily AS (
  SELECT movie_id, CAST(date AS DATE) AS day, count(*) AS votes, sum(rating) AS s
  FROM lake_ratings WHERE date IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2
)"""

CUMULATIVE_VOTES_BY_DAY_SQL = f"""{_DAILY}
SELECT movie_id, day, votes, CAST(sum(votes) OVER (PARTITION BY movie_id ORDER BY day) AS BIGINT) AS cumulative_votes
FROM daily"""

MOVING_AVG_RATING_30D_SQL = f"""{_DAILY}
SELECT d.movie_id, d.day, CAST(sum(e.votes) AS BIGINT) AS window_votes, sum(e.s) / sum(e.votes) AS window_avg
FROM daily d JOIN daily e ON d.movie_id = e.movie_id AND e.day BETWEEN d.day - 29 AND d.day
GROUP BY d.movie_id, d.day"""

USER_RATING_GAPS_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(date AS DATE) AS day FROM lake_ratings WHERE date IS NOT NULL),
gaps AS (SELECT user_id, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS gap FROM days)
SELECT user_id, count(*) AS rating_days, CAST(max(gap) AS INTEGER) AS max_gap_days FROM gaps GROUP BY user_id"""

COHORT_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', date) AS DATE) AS month
                FROM lake_ratings WHERE date IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
activity AS (
  SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_since, count(*) AS active_users
  FROM months m JOIN cohorts c USING (user_id) GROUP BY 1, 2
)
SELECT a.cohort, a.months_since, a.active_users, s.n AS cohort_size
FROM activity a JOIN (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort) s USING (cohort)"""

MOVIE_MONTHLY_TREND_SQL = """
WITH monthly AS (
  SELECT movie_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS votes, avg(rating) AS avg_rating
  FROM lake_ratings WHERE date IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2
)
SELECT m.movie_id, m.month, m.votes, m.avg_rating, m.votes - coalesce(p.votes, 0) AS votes_change
FROM monthly m LEFT JOIN monthly p ON p.movie_id = m.movie_id AND p.month = m.month - INTERVAL 1 MONTH"""
