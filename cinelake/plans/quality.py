"""Data-quality reports over parsed ratings and the title catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.text import collapse_white_space
from cinelake.operators.joins import broadcast_if_bounded, join_dimension
from cinelake.plans.parsing import DECODED_TITLES_SQL, LABELLED_LINES_SQL
from cinelake.plans.summaries import known_titles, parsed_ratings
from cinelake.sources import lake, titles


def _decoded_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = lake.title_lines(spark, data_dir)
    decoded = raw.select("line_no", "raw", F.decode(F.col("raw"), "ISO-8859-1").alias("text"))
    return titles.decode_title_text(decoded).drop("text")


def global_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each rating value over all parsed ratings."""
    counts = parsed_ratings(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"))
    # The grouped result has one row per distinct rating value: tiny.
    total = F.sum("ratings").over(Window.partitionBy(F.lit(0)))
    return counts.select("rating", "ratings", (F.col("ratings") / total).alias("share"))


def weekday_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per ISO day of week (1 Monday to 7 Sunday)."""
    rows = parsed_ratings(spark, data_dir)
    return rows.groupBy((F.weekday(F.col("date")) + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")
    )


def duplicate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie, user, rating and date combinations parsed on two or more lines."""
    keys = ["movie_id", "user_id", "rating", "date"]
    grouped = parsed_ratings(spark, data_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2)


def rating_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed ratings outside 1 to 5 stars."""
    rows = parsed_ratings(spark, data_dir)
    return rows.where(~F.col("rating").between(1, 5)).select("line_id", "movie_id", "user_id", "rating", "date")


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies with no title line at all, and how many ratings the join loses."""
    parsed = parsed_ratings(spark, data_dir).select("movie_id", "user_id", F.lit(1).alias("parsed"))
    lake_rows = lake.lake_ratings(spark, data_dir).select("movie_id", "user_id", F.lit(0).alias("parsed"))
    titled = titles.decode_title_lines(lake.title_lines(spark, data_dir)).select("movie_id").distinct()
    orphans = parsed.unionByName(lake_rows).join(broadcast_if_bounded(titled), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(
        F.sum("parsed").cast("bigint").alias("parsed_ratings"),
        F.sum(1 - F.col("parsed")).cast("bigint").alias("lake_ratings"),
        F.count_distinct("user_id").alias("users"),
    )


def yearless_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose title lines all lack a release year, with their ratings."""
    decoded = titles.decode_title_lines(lake.title_lines(spark, data_dir))
    per_movie = decoded.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("title_lines"),
        F.min_by("title", "line_no").alias("title"),
        F.count("year_of_release").alias("known_years"),
    )
    yearless = per_movie.where(F.col("known_years") == 0).drop("known_years")
    counts = parsed_ratings(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    joined = join_dimension(counts, yearless, "movie_id", "right")
    return joined.select(
        "movie_id", "title_lines", "title", F.coalesce(F.col("ratings"), F.lit(0)).alias("ratings")
    )


def duplicate_title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids on two or more title lines."""
    grouped = _decoded_with_raw(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("title").alias("distinct_titles"),
        (F.count_distinct("raw") == 1).alias("identical"),
        F.array_sort(F.collect_list("line_no")).alias("line_nos"),
    )
    return grouped.where(F.col("lines") >= 2)


def remade_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles released in two or more years."""
    clean = known_titles(spark, data_dir).where(F.col("title").isNotNull())
    grouped = clean.groupBy("title").agg(
        F.array_sort(F.collect_set("year_of_release")).alias("years"),
        F.count_distinct("movie_id").alias("movies"),
    )
    return grouped.where(F.size("years") >= 2)


def case_fold_latin1(c):
    """Full Unicode case folding for Latin-1 text.

    Within ISO-8859-1, folding is lower-casing plus two expansions that
    lower() does not do: U+00DF (sharp s) folds to 'ss' and U+00B5 (micro
    sign) folds to U+03BC (Greek small mu).
    """
    return F.replace(F.replace(F.lower(c), F.lit("ß"), F.lit("ss")), F.lit("µ"), F.lit("μ"))


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal forms (white space collapsed, case folded) shared by several stored titles."""
    decoded = titles.decode_title_lines(lake.title_lines(spark, data_dir)).where(F.col("title").isNotNull())
    normed = decoded.withColumn("norm_title", case_fold_latin1(collapse_white_space(F.col("title"))))
    grouped = normed.groupBy("norm_title").agg(
        F.array_sort(F.collect_set("title")).alias("variants"), F.count(F.lit(1)).alias("lines")
    )
    return grouped.where(F.size("variants") >= 2)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PARSED = f"WITH {LABELLED_LINES_SQL},\n{DECODED_TITLES_SQL}"

GLOBAL_RATING_DISTRIBUTION_SQL = f"""{_PARSED}
SELECT rating, count(*) AS ratings, count(*) / sum(count(*)) OVER () AS share FROM parsed GROUP BY rating"""

WEEKDAY_VOTES_SQL = f"""{_PARSED}
SELECT CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS ratings, avg(rating) AS avg_rating
FROM parsed GROUP BY 1"""

DUPLICATE_RATING_LINES_SQL = f"""{_PARSED}
SELECT movie_id, user_id, rating, date, count(*) AS copies FROM parsed GROUP BY ALL HAVING count(*) >= 2"""

RATING_RANGE_VIOLATIONS_SQL = f"""{_PARSED}
SELECT line_id, movie_id, user_id, rating, date FROM parsed WHERE rating < 1 OR rating > 5"""

ORPHAN_RATINGS_SQL = f"""{_PARSED},
both_sources AS (
  SELECT movie_id, user_id, 1 AS parsed FROM parsed
  UNION ALL SELECT movie_id, user_id, 0 FROM lake_ratings
)
SELECT movie_id, CAST(sum(parsed) AS BIGINT) AS parsed_ratings, CAST(sum(1 - parsed) AS BIGINT) AS lake_ratings,
       count(DISTINCT user_id) AS users
FROM both_sources WHERE movie_id NOT IN (SELECT movie_id FROM decoded_titles) GROUP BY movie_id"""

YEARLESS_TITLE_RATINGS_SQL = f"""{_PARSED},
per_movie AS (
  SELECT movie_id, count(*) AS title_lines, arg_min_null(title, line_no) AS title
  FROM decoded_titles GROUP BY movie_id HAVING count(year_of_release) = 0
)
SELECT m.movie_id, m.title_lines, m.title,
       (SELECT count(*) FROM parsed p WHERE p.movie_id = m.movie_id) AS ratings
FROM per_movie m"""

DUPLICATE_TITLE_IDS_SQL = f"""{_PARSED}
SELECT movie_id, count(*) AS lines, count(DISTINCT title) AS distinct_titles,
       count(DISTINCT raw) = 1 AS identical, list_sort(list(line_no)) AS line_nos
FROM decoded_titles GROUP BY movie_id HAVING count(*) >= 2"""

REMADE_TITLES_SQL = f"""{_PARSED}
SELECT title, list_sort(list(DISTINCT year_of_release)) AS years, count(DISTINCT movie_id) AS movies
FROM clean_titles WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT year_of_release) >= 2"""

TITLE_SPELLING_VARIANTS_SQL = rf"""{_PARSED},
normed AS (
  SELECT title, replace(replace(lower(regexp_replace(regexp_replace(title,
           '^{{ws}}+|{{ws}}+$', '', 'g'), '{{ws}}+', ' ', 'g')), 'ß', 'ss'), 'µ', 'μ') AS norm_title
  FROM decoded_titles WHERE title IS NOT NULL
)
SELECT norm_title, list_sort(list(DISTINCT title)) AS variants, count(*) AS lines
FROM normed GROUP BY norm_title HAVING count(DISTINCT title) >= 2""".replace(
    "{ws}", r"[\t\n\x0B\f\r\x{85}\p{Z}]"
)
