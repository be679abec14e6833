"""Summary arithmetic, the golden summary and agreement of the two plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinelake.functions.ratings import decade, rounded_mean
from cinelake.operators import summary
from cinelake.plans import ingest, sql_views, summaries
from tests.oracle import data_dir

RATINGS = "movie_id bigint, user_id bigint, rating bigint, date timestamp_ntz"
TITLES = "movie_id bigint, year_of_release bigint, title string"


def test_rounding_is_exact_half_up(spark):
    cases = [(201, 200, 1.01), (1, 3, 0.33), (2, 3, 0.67), (5, 2, 2.5), (1005, 1000, 1.01), (0, 4, 0.0), (15, 0, None)]
    df = spark.createDataFrame([(t, n) for t, n, _ in cases], "t bigint, n bigint")
    got = [r[0] for r in df.select(rounded_mean(F.col("t"), F.col("n"))).collect()]
    assert got == [c[2] for c in cases]


def test_decade_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1999,), (2000,), (-15,), (5,)], "y bigint")
    assert [r[0] for r in df.select(decade(F.col("y"))).collect()] == [1990, 2000, -10, 0]


def golden(spark):
    d = dt.datetime(2005, 1, 1)
    ratings = spark.createDataFrame(
        [(1, 101, 5, d), (1, 102, 4, d), (1, 103, 4, d), (2, 101, 3, d), (4, 104, 1, d), (4, 104, 1, d),
         (5, 105, 2, d), (6, 106, 5, d), (7, 107, 4, d), (99, 108, 5, d)],
        RATINGS,
    )
    titles = spark.createDataFrame(
        [(1, 1999, "Paper Harbor"), (3, 1985, "Nobody Watched"), (4, 2000, "Café Nocturne"),
         (5, 1999, "Paper Harbor"), (6, 2004, "Red, Green, Blue"), (7, 1975, "Paper Harbor")],
        TITLES,
    )
    return ratings, titles


def test_duplicate_title_id_doubles_ratings(spark):
    ratings, _ = golden(spark)
    titles = spark.createDataFrame([(4, 2000, "Café Nocturne"), (4, 2000, "Café Nocturne")], TITLES)
    row = summary.summarize_titles(summary.enrich_ratings(ratings, titles)).collect()[0]
    assert row.votes_number == 4


def test_null_ratings_are_ignored(spark):
    d = dt.datetime(2005, 1, 1)
    ratings = spark.createDataFrame([(1, 1, None, d), (1, 2, 4, d), (2, 3, None, None)], RATINGS)
    titles = spark.createDataFrame([(1, 1999, "A"), (2, 1999, "B")], TITLES)
    got = {r.title: (r.avg_rating, r.votes_number) for r in summary.summarize_via_movie_totals(ratings, titles).collect()}
    assert got == {"A": (4.0, 1), "B": (None, 0)}


def test_both_summary_plans_agree(spark):
    folder = data_dir("sf0.01")
    stored = sorted((tuple(r) for r in summaries.title_summary(spark, folder).collect()), key=repr)
    planned = sorted((tuple(r) for r in summaries.summary_rows(spark, folder).collect()), key=repr)
    assert stored == planned
    enriched = summaries.enriched_ratings(spark, folder).count()
    assert enriched == sum(r[4] for r in stored)


def test_direct_summary_refuses_an_existing_table(spark, tmp_path):
    folder = data_dir("sf0.001")
    clean = summaries.known_titles(spark, folder)
    spark.sql("CREATE DATABASE IF NOT EXISTS direct_test")
    target = "direct_test.summary_once"
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    pattern = f"{folder}/lake_ratings*.parquet"
    ingest.title_summary_direct_to(spark, pattern, clean, target)
    before = spark.table(target).count()
    try:
        ingest.title_summary_direct_to(spark, pattern, clean, target)
        raised = False
    except Exception:
        raised = True
    assert raised and spark.table(target).count() == before


def test_sql_over_views_leaves_no_view(spark):
    def temporary():
        return {t.name for t in spark.catalog.listTables() if t.isTemporary}

    before = temporary()
    rows = sql_views.sql_over_views(spark, {"numbers": spark.range(3)}, "SELECT sum(id) AS total FROM {numbers}")
    assert rows.first().total == 3 and temporary() == before
