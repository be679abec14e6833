"""Title summaries, the enriched rating table and the dashboard rankings.

The enriched table and the summary are stored as catalog tables, rebuilt in
full on each run (:func:`title_summary`).  The rankings and roll-ups need
no stored table: they total ratings per movie first (a map-side partial
aggregate that also absorbs the hot movies), join the small per-movie totals to
the titles and group by title and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.ratings import decade, rounded_mean
from cinelake.operators import ranking, summary
from cinelake.operators.joins import join_dimension
from cinelake.plans.parsing import DECODED_TITLES_SQL, LABELLED_LINES_SQL
from cinelake.sinks.tables import overwrite_table
from cinelake.sources import blocks, lake, titles
from cinelake.workspace import new_run

ENRICHED_TABLE = "enriched_ratings"
SUMMARY_TABLE = "title_summary"


def parsed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.parse_rating_blocks(lake.rating_lines(spark, data_dir))


def known_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.clean_titles(titles.decode_title_lines(lake.title_lines(spark, data_dir)))


def store_enriched(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    """Rebuild ``<database>.enriched_ratings`` and return it."""
    name = f"{database}.{ENRICHED_TABLE}"
    overwrite_table(summary.enrich_ratings(parsed_ratings(spark, data_dir), known_titles(spark, data_dir)), name)
    return spark.table(name)


def enriched_ratings(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Every parsed rating with the year and title of each clean title line of its movie.

    Stored as table ``enriched_ratings`` of ``database``, which each run rebuilds, or
    of a new database if none is named.
    """
    return store_enriched(spark, data_dir, database or new_run(spark, "enriched").database)


def title_summary(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Flagship: decade, rounded mean rating and vote count per title and year.

    Stored as table ``title_summary`` of ``database``, beside the ``enriched_ratings``
    that it is computed from.  Each run rebuilds both; without a name they go to a new
    database.
    """
    database = database or new_run(spark, "summary").database
    name = f"{database}.{SUMMARY_TABLE}"
    overwrite_table(summary.summarize_titles(store_enriched(spark, data_dir, database)), name)
    return spark.table(name)


def summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title summary as a plan, pre-aggregated per movie, nothing stored."""
    return summary.summarize_via_movie_totals(parsed_ratings(spark, data_dir), known_titles(spark, data_dir))


def summarize_sources(parsed: DataFrame, lake_rows: DataFrame, clean: DataFrame) -> DataFrame:
    """The title summary over parsed ratings and lake ratings together."""
    cols = ["movie_id", "user_id", "rating", "date"]
    return summary.summarize_via_movie_totals(parsed.select(*cols).unionByName(lake_rows.select(*cols)), clean)


def combined_title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title summary over parsed block text and lake ratings together."""
    return summarize_sources(parsed_ratings(spark, data_dir), lake.lake_ratings(spark, data_dir), known_titles(spark, data_dir))


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-rated title and year rows."""
    ranked = ranking.top_k(summary_rows(spark, data_dir), ranking.top_rated_order(), 10)
    return ranked.select("rank", *summary.SUMMARY_COLUMNS)


def most_voted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten title and year rows with the most votes."""
    ranked = ranking.top_k(summary_rows(spark, data_dir), ranking.most_voted_order(), 10)
    return ranked.select("rank", *summary.SUMMARY_COLUMNS)


def top_rated_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-rated title and year rows of each release decade."""
    ranked = ranking.top_k_per_group(summary_rows(spark, data_dir), ["decade"], ranking.top_rated_order(), 5)
    return ranked.select("decade", "rank", "title", "year_of_release", "avg_rating", "votes_number")


def most_voted_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most-voted titles of each release year."""
    ranked = ranking.top_k_per_group(
        summary_rows(spark, data_dir), ["year_of_release"], ranking.most_voted_order(), 3
    )
    return ranked.select("year_of_release", "rank", "title", "votes_number", "avg_rating")


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the title summary up to release decades (mean over all ratings)."""
    totals = summary.movie_totals(parsed_ratings(spark, data_dir))
    joined = join_dimension(totals, known_titles(spark, data_dir).select("movie_id", "title", "year_of_release"), "movie_id")
    with_decade = joined.withColumn("decade", decade(F.col("year_of_release")))
    grouped = with_decade.groupBy("decade").agg(
        # A struct is never null, so a null title still counts as a group.
        F.count_distinct(F.struct("title", "year_of_release")).alias("titles"),
        F.count_distinct("movie_id").alias("movies"),
        F.sum("votes").alias("votes"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return grouped.select(
        "decade",
        "titles",
        "movies",
        "votes",
        rounded_mean(F.col("rating_sum"), F.col("votes")).alias("avg_rating"),
    )


def distinct_users_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact audience (distinct users) and votes per title and year."""
    enriched = summary.enrich_ratings(parsed_ratings(spark, data_dir), known_titles(spark, data_dir))
    # Two-level aggregation: distinct (title, year, user) first, spread over
    # all tasks by the user, then a count per title.
    per_user = enriched.groupBy("title", "year_of_release", "user_id").agg(F.count("rating").alias("votes"))
    return per_user.groupBy("title", "year_of_release").agg(
        F.count(F.lit(1)).alias("users"), F.sum("votes").alias("votes_number")
    )


def merged_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary groups that merge two or more different movies."""
    totals = summary.movie_totals(parsed_ratings(spark, data_dir))
    joined = join_dimension(totals, known_titles(spark, data_dir).select("movie_id", "title", "year_of_release"), "movie_id")
    grouped = joined.groupBy("title", "year_of_release").agg(
        F.array_sort(F.collect_set("movie_id")).alias("movie_ids"), F.sum("votes").alias("votes_number")
    )
    return grouped.where(F.size("movie_ids") >= 2)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SOURCES = f"WITH {LABELLED_LINES_SQL},\n{DECODED_TITLES_SQL},"

ENRICHED_RATINGS_SQL = f"""{_SOURCES}
enriched AS (
  SELECT p.movie_id, p.user_id, p.rating, p.date, t.year_of_release, t.title
  FROM parsed p JOIN clean_titles t ON p.movie_id = t.movie_id
)
SELECT * FROM enriched"""

ROUNDED_MEAN_SQL = (
    "CASE WHEN count({r}) > 0 THEN CAST(sign(sum({r})) * ((200 * abs(sum({r})) + count({r})) "
    "// (2 * count({r}))) AS DOUBLE) / 100 END"
)

TITLE_SUMMARY_SQL = f"""{_SOURCES}
enriched AS (
  SELECT p.movie_id, p.user_id, p.rating, p.date, t.year_of_release, t.title
  FROM parsed p JOIN clean_titles t ON p.movie_id = t.movie_id
),
summary AS (
  SELECT title, year_of_release, year_of_release - year_of_release % 10 AS decade,
         {ROUNDED_MEAN_SQL.format(r="rating")} AS avg_rating,
         count(rating) AS votes_number
  FROM enriched GROUP BY title, year_of_release
)
SELECT * FROM summary"""

_SUMMARY_CTES = TITLE_SUMMARY_SQL.rsplit("SELECT * FROM summary", 1)[0]

TOP_RATED_SQL = f"""{_SUMMARY_CTES}
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, votes_number DESC, title ASC NULLS FIRST,
                                 year_of_release) AS INTEGER) AS rank, *
FROM summary ORDER BY avg_rating DESC NULLS LAST, votes_number DESC, title ASC NULLS FIRST, year_of_release LIMIT 10"""

MOST_VOTED_SQL = f"""{_SUMMARY_CTES}
SELECT CAST(row_number() OVER (ORDER BY votes_number DESC, title ASC NULLS FIRST, year_of_release) AS INTEGER) AS rank, *
FROM summary ORDER BY votes_number DESC, title ASC NULLS FIRST, year_of_release LIMIT 10"""

TOP_RATED_PER_DECADE_SQL = f"""{_SUMMARY_CTES}
SELECT decade, rank, title, year_of_release, avg_rating, votes_number FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY avg_rating DESC NULLS LAST, votes_number DESC,
                                    title ASC NULLS FIRST, year_of_release) AS INTEGER) AS rank
  FROM summary) WHERE rank <= 5"""

MOST_VOTED_PER_YEAR_SQL = f"""{_SUMMARY_CTES}
SELECT year_of_release, rank, title, votes_number, avg_rating FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year_of_release ORDER BY votes_number DESC,
                                    title ASC NULLS FIRST) AS INTEGER) AS rank
  FROM summary) WHERE rank <= 3"""

DECADE_SUMMARY_SQL = f"""{_SUMMARY_CTES}
SELECT year_of_release - year_of_release % 10 AS decade,
       count(DISTINCT (title, year_of_release)) AS titles,
       count(DISTINCT movie_id) AS movies, count(rating) AS votes,
       {ROUNDED_MEAN_SQL.format(r="rating")} AS avg_rating
FROM enriched GROUP BY 1"""

DISTINCT_USERS_PER_TITLE_SQL = f"""{_SUMMARY_CTES}
SELECT title, year_of_release, count(DISTINCT user_id) AS users, count(rating) AS votes_number
FROM enriched GROUP BY title, year_of_release"""

MERGED_TITLE_GROUPS_SQL = f"""{_SUMMARY_CTES}
SELECT title, year_of_release, list_sort(list(DISTINCT movie_id)) AS movie_ids, count(rating) AS votes_number
FROM enriched GROUP BY title, year_of_release HAVING count(DISTINCT movie_id) >= 2"""

COMBINED_TITLE_SUMMARY_SQL = f"""{_SOURCES}
both_sources AS (
  SELECT movie_id, user_id, rating, date FROM parsed
  UNION ALL SELECT movie_id, user_id, rating, date FROM lake_ratings
),
enriched AS (
  SELECT b.*, t.year_of_release, t.title FROM both_sources b JOIN clean_titles t ON b.movie_id = t.movie_id
)
SELECT title, year_of_release, year_of_release - year_of_release % 10 AS decade,
       {ROUNDED_MEAN_SQL.format(r="rating")} AS avg_rating, count(rating) AS votes_number
FROM enriched GROUP BY title, year_of_release"""
