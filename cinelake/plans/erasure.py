"""Erase users on request: from the raw rating text, the lake and the summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text import shard_of, strip_white_space
from cinelake.operators.joins import join_dimension
from cinelake.plans.lake_reports import top_users
from cinelake.plans.parsing import LABELLED_LINES_SQL
from cinelake.plans.summaries import known_titles, summarize_sources
from cinelake.sinks.tables import overwrite_table
from cinelake.sources import blocks, lake
from cinelake.workspace import Run, new_run

FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def rater_digits(line: Column) -> Column:
    """The digits before a line's first comma, without leading zeros; null if it has others.

    Malformed lines name a rater too, so full-width digits and ids of any length count.
    """
    first = F.translate(strip_white_space(F.substring_index(line, ",", 1)), FULL_WIDTH_DIGITS, "0123456789")
    return F.when(first.rlike("^[0-9]+$"), F.ltrim(first, F.lit("0")))


def mark_erased(lines: DataFrame, lake_rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sources with ``erased``: the id to erase that the row belongs to, or null."""
    by_text = ids.select(F.ltrim(F.col("erased").cast("string"), F.lit("0")).alias("digits"), "erased")
    digits = F.when(blocks.line_kind(strip_white_space(F.col("line"))) != blocks.HEADER, rater_digits(F.col("line")))
    text = join_dimension(lines.withColumn("digits", digits), by_text, "digits", "left").drop("digits")
    by_id = ids.select(F.col("erased").alias("user_id"), "erased")
    return text, join_dimension(lake_rows, by_id, "user_id", "left").select(*lake_rows.columns, "erased")


def erase_to(lines: DataFrame, lake_rows: DataFrame, clean: DataFrame, ids: DataFrame, run: Run) -> DataFrame:
    """Write what remains of both sources, and the title summary of it, into ``run``.

    Returns rows, erased rows and erased users per source and shard.
    """
    spark = lines.sparkSession
    text, stored = mark_erased(lines, lake_rows, ids)
    for marked, name in ((text, lake.RATING_LINES), (stored, lake.LAKE_RATINGS)):
        marked.where("erased IS NULL").drop("erased").write.mode("overwrite").parquet(run.child(f"{name}.parquet"))
    parsed = blocks.parse_rating_blocks(lake.rating_lines(spark, run.path))
    overwrite_table(summarize_sources(parsed, lake.lake_ratings(spark, run.path), clean), run.table("title_summary"))
    text_rows = text.select(F.lit("text").alias("source"), shard_of(F.col("file_name")).alias("shard"), "erased")
    rows = text_rows.unionByName(stored.select(F.lit("lake").alias("source"), "shard", "erased"))
    return rows.groupBy("source", "shard").agg(
        F.count("*").alias("rows"), F.count("erased").alias("erased"), F.count_distinct("erased").alias("users")
    )


def erase_users(spark: SparkSession, data_dir: str, user_ids: Sequence[int] | None = None) -> DataFrame:
    """Erase ``user_ids``, by default the ten most active users, and report what went."""
    if user_ids is None:
        user_ids = [row.user_id for row in top_users(spark, data_dir).collect()]
    ids = spark.createDataFrame([(i,) for i in set(user_ids)], "erased long")
    sources = lake.rating_lines(spark, data_dir), lake.lake_ratings(spark, data_dir)
    return erase_to(*sources, known_titles(spark, data_dir), ids, new_run(spark, "erasure"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ERASED_ROWS_SQL = f"""WITH {LABELLED_LINES_SQL},
ids AS (SELECT user_id FROM lake_ratings GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10),
raters AS (
  SELECT shard, kind, translate(regexp_extract(text, '^[^,]*'), '{FULL_WIDTH_DIGITS}', '0123456789') AS field FROM kinds),
named AS (
  SELECT 'text' AS source, shard,
         CASE WHEN kind <> 'header' THEN TRY_CAST(regexp_extract(field, '^([0-9]+)[\\s\\p{{Z}}]*$', 1) AS HUGEINT) END AS id
  FROM raters
  UNION ALL SELECT 'lake', shard, user_id FROM lake_ratings)
SELECT source, shard, count(*) AS rows, count(user_id) AS erased, count(DISTINCT user_id) AS users
FROM named LEFT JOIN ids ON id = user_id GROUP BY source, shard"""
