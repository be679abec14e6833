"""Keyed upserts, day-partitioned layouts and external tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.plans import ingest, lake_reports
from cinelake.sources import lake
from cinelake.workspace import new_run
from tests.oracle import data_dir


def test_incremental_upsert_equals_one_load_and_replays_are_harmless(spark):
    folder = data_dir("odd")
    rows = lake.lake_ratings(spark, folder)
    run = new_run(spark, "upsert_test")
    one = run.table("one_load")
    lake_reports.merge_current_ratings(spark, one, rows, run.child("s1"))
    inc = run.table("in_loads")
    cut = rows.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    early, late = rows.where(F.col("loaded_at") < F.lit(cut)), rows.where(F.col("loaded_at") >= F.lit(cut))
    # A load of one user's rows touches only a few buckets; the others must stay.
    one_user = rows.agg(F.min("user_id")).first()[0]
    few = rows.where(F.col("user_id") == one_user)
    for batch in (late, few, early, few, late):
        lake_reports.merge_current_ratings(spark, inc, batch, run.child("s2"))
    cols = ["user_id", "movie_id", "rating", "date", "loaded_at"]
    a = sorted(tuple(r) for r in spark.table(one).select(*cols).collect())
    b = sorted(tuple(r) for r in spark.table(inc).select(*cols).collect())
    assert a == b
    assert len(a) == rows.select("user_id", "movie_id").distinct().count()


def test_shard_tables_sorted_pruned_and_replaced(spark):
    folder = data_dir("sf0.001")
    run = new_run(spark, "layout_test")
    ratings, _ = ingest.stage_rating_lines(spark, lake.rating_lines(spark, folder), run.child("stage"))
    names = ingest.build_tables_from(spark, ratings, run.database)
    first = sorted(tuple(r) for r in ingest.shard_table_report(spark, names).collect())
    names = ingest.build_tables_from(spark, ratings, run.database)
    assert sorted(tuple(r) for r in ingest.shard_table_report(spark, names).collect()) == first
    table = spark.table(names[0])
    # Within every file, movie ids ascend.
    files = table.select(F.input_file_name().alias("f"), "movie_id").groupBy("f").agg(F.collect_list("movie_id").alias("ids"))
    for r in files.collect():
        assert r.ids == sorted(r.ids)
    day = table.agg(F.max("day")).first()[0]
    pruned = table.where(F.col("day") == F.lit(day))
    assert pruned.inputFiles() and all(f"day={day.isoformat()}" in f for f in pruned.inputFiles())
    assert len(pruned.inputFiles()) < len(table.inputFiles())


def test_external_tables_leave_files_when_dropped(spark):
    from cinelake.sinks import files, tables
    from cinelake.sources import titles

    folder = data_dir("sf0.001")
    run = new_run(spark, "external_test")
    ratings, _ = ingest.stage_rating_lines(spark, lake.rating_lines(spark, folder), run.child("stage"))
    decoded = titles.decode_title_lines(lake.title_lines(spark, folder))
    paths = files.publish_datasets(ingest.lake_datasets(ratings, decoded), run.child("lake"), "prefix")
    names = tables.register_external_tables(spark, paths, run.database)
    report = {r.table_name: r for r in ingest.external_table_report(spark, names).collect()}
    assert report["external_titles"].columns == "movie_id,year_of_release,title"
    assert report["external_ratings_1"].columns == "movie_id,user_id,rating,date"
    assert report["external_titles"].rows == decoded.count()
    spark.sql(f"DROP TABLE {run.database}.external_titles")
    assert spark.read.parquet(paths["titles"]).count() == report["external_titles"].rows
    # A second registration replaces the definitions and sees the same files.
    names = tables.register_external_tables(spark, paths, run.database)
    assert spark.table(names[-1]).count() == report["external_titles"].rows


def test_ingest_restarted_part_way_matches_a_clean_run(spark):
    from cinelake.sinks import files
    from cinelake.sources import titles

    folder = data_dir("sf0.001")
    clean = new_run(spark, "ingest_clean")
    clean_tables = ingest.ingest_to(spark, folder, clean.child("lake"), clean.database)

    # A run that stopped after staging and publishing, then started over.
    again = new_run(spark, "ingest_again")
    root = again.child("lake")
    ratings, _ = ingest.stage_rating_lines(spark, lake.rating_lines(spark, folder), f"{root}/_stage")
    decoded = titles.decode_title_lines(lake.title_lines(spark, folder))
    files.publish_datasets(ingest.lake_datasets(ratings, decoded), root, ingest.LAKE_PREFIX)
    again_tables = ingest.ingest_to(spark, folder, root, again.database)

    for a, b in zip(clean_tables, again_tables):
        rows_a = sorted(tuple(r) for r in spark.table(a).collect())
        rows_b = sorted(tuple(r) for r in spark.table(b).collect())
        assert rows_a == rows_b
    assert spark.table(f"{again.database}.rating_rejects").count() == spark.table(f"{clean.database}.rating_rejects").count()
    for name in ("external_titles", "external_ratings_1"):
        assert spark.table(f"{again.database}.{name}").count() == spark.table(f"{clean.database}.{name}").count()


def test_day_results_ignore_the_session_time_zone(spark):
    from cinelake.plans import timeseries

    folder = data_dir("sf0.001")
    previous = spark.conf.get("spark.sql.session.timeZone")

    def snapshot():
        daily = sorted(tuple(r) for r in lake_reports.daily_votes(spark, folder).collect())
        trend = sorted(tuple(r) for r in timeseries.movie_monthly_trend(spark, folder).collect())
        late = sorted(tuple(r) for r in lake_reports.late_arrival_report(spark, folder).collect())
        return daily, trend, late

    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert snapshot() == utc
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
