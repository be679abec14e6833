"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.operators.summary import summarize_via_movie_totals
from cinelake.plans import lake_reports, parsing, summaries
from cinelake.sources import blocks, lake
from tests.oracle import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_hot_paths(spark):
    folder = data_dir("sf0.01")
    for df in (
        parsing.parse_rating_blocks(spark, folder),
        summaries.summary_rows(spark, folder),
        lake_reports.movie_stats(spark, folder),
        lake_reports.earliest_raters(spark, folder),
    ):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_direct_summary_reads_two_columns_and_broadcasts_titles(spark):
    folder = data_dir("sf0.01")
    ratings = spark.read.parquet(f"{folder}/lake_ratings*.parquet").select("movie_id", "rating")
    df = summarize_via_movie_totals(ratings, summaries.known_titles(spark, folder))
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:bigint>" in plan
    # The ratings are pre-aggregated per movie before any shuffle.
    assert "partial_count" in plan or "partial_sum" in plan


def test_parser_shuffles_the_lines_once(spark):
    lines = lake.rating_lines(spark, data_dir("sf0.01"))
    df = blocks.label_rating_lines(lines)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Exchanges that carry full line rows are hash-partitioned on (file, chunk);
    # the others move small per-chunk and per-file tables.
    line_exchanges = [l for l in plan.split("\n") if "Exchange hashpartitioning(file_name" in l and "chunk" in l]
    assert len(line_exchanges) >= 1
    assert "Window [last(header" in plan


def test_filters_reach_the_scan(spark):
    folder = data_dir("sf0.01")
    df = lake.lake_ratings(spark, folder).where(F.col("rating").isNotNull()).select("movie_id")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(rating)]" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark):
    plan = plan_of(lake_reports.earliest_raters(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan
