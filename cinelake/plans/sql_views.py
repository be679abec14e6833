"""The title summary written as Spark SQL over temporary views.

Teams that keep their models as SQL can name DataFrames as views and run one
statement with CTEs; Catalyst plans it exactly like the DataFrame version
(broadcast join to the titles, partial and final aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans.summaries import known_titles, parsed_ratings

SUMMARY_STATEMENT = """
WITH enriched AS (
  SELECT r.movie_id, r.user_id, r.rating, r.date, t.year_of_release, t.title
  FROM {ratings} r JOIN {titles} t ON r.movie_id = t.movie_id
),
totals AS (
  SELECT title, year_of_release, count(rating) AS votes_number, sum(rating) AS rating_sum
  FROM enriched GROUP BY title, year_of_release
)
SELECT title, year_of_release, year_of_release - year_of_release % 10 AS decade,
       CASE WHEN votes_number > 0 THEN
         signum(rating_sum) * CAST((abs(rating_sum) * 200 + votes_number) DIV (2 * votes_number) AS DOUBLE) / 100
       END AS avg_rating,
       votes_number
FROM totals
"""


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], statement: str) -> DataFrame:
    """Run ``statement``, which refers to the DataFrames as ``{name}`` placeholders.

    Spark names them for this statement only, so no view stays behind in the session.
    """
    return spark.sql(statement, **views)


def title_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title summary from parsed ratings and clean titles, as one SQL statement."""
    views = {"ratings": parsed_ratings(spark, data_dir), "titles": known_titles(spark, data_dir)}
    return sql_over_views(spark, views, SUMMARY_STATEMENT)
