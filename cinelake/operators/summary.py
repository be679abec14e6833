"""Per-title summaries: decade, rounded mean rating and vote count.

Titles merge by exact text and release year; different movies sharing both
fall into one group, other years stay apart.  Two plans give the same rows:

* :func:`summarize_titles` groups enriched rows (one per rating and title line);
* :func:`summarize_via_movie_totals` first totals ratings per movie with a
  map-side partial aggregate, so only one small row per movie and task is
  shuffled, then joins those totals to the titles.  A movie id on two title
  lines contributes its totals twice, exactly like the row-level join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.ratings import decade, exact_sum, rounded_mean
from cinelake.operators.joins import join_dimension

SUMMARY_COLUMNS = ("title", "year_of_release", "decade", "avg_rating", "votes_number")
TITLE_KEY = ("title", "year_of_release")


def finish_summary(grouped: DataFrame) -> DataFrame:
    """Summary columns from per-title ``votes_number`` and ``rating_sum``."""
    return grouped.select(
        "title",
        "year_of_release",
        decade(F.col("year_of_release")).alias("decade"),
        rounded_mean(F.col("rating_sum"), F.col("votes_number")).alias("avg_rating"),
        "votes_number",
    )


def summarize_titles(enriched: DataFrame) -> DataFrame:
    """Summary rows from enriched ratings (title, year_of_release, rating)."""
    grouped = enriched.groupBy(*TITLE_KEY).agg(
        F.count("rating").alias("votes_number"), exact_sum(F.col("rating")).alias("rating_sum")
    )
    return finish_summary(grouped)


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Per movie_id: rows, votes (non-null ratings) and their sum."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("votes"),
        exact_sum(F.col("rating")).alias("rating_sum"),
    )


def summarize_via_movie_totals(ratings: DataFrame, clean_titles: DataFrame) -> DataFrame:
    """Summary rows from raw ratings, pre-aggregated per movie before the join."""
    totals = movie_totals(ratings)
    titles = clean_titles.select("movie_id", "title", "year_of_release")
    joined = join_dimension(totals, titles, "movie_id")
    grouped = joined.groupBy(*TITLE_KEY).agg(
        F.sum("votes").alias("votes_number"), F.sum("rating_sum").alias("rating_sum")
    )
    return finish_summary(grouped)


def enrich_ratings(ratings: DataFrame, clean_titles: DataFrame) -> DataFrame:
    """Every rating of a movie with a clean title line, once per such line."""
    titles = clean_titles.select("movie_id", "year_of_release", "title")
    return join_dimension(ratings.select("movie_id", "user_id", "rating", "date"), titles, "movie_id").select(
        "movie_id", "user_id", "rating", "date", "year_of_release", "title"
    )
