"""Legal but extreme input, and settings that change between runs."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cinelake.functions.text import ascii_id
from cinelake.operators.summary import enrich_ratings, summarize_titles, summarize_via_movie_totals
from cinelake.plans import erasure, graph, history, ingest, summaries
from cinelake.sources import lake
from cinelake.sources.titles import clean_titles
from cinelake.sinks.tables import create_table_once
from cinelake.streaming import lake_streams
from cinelake.workspace import new_run
from tests.oracle import data_dir


def test_ids_with_leading_zeros_are_read(spark):
    texts = spark.createDataFrame([("00000000000000000012",), ("9223372036854775808",), ("",)], "t string")
    assert [r[0] for r in texts.select(ascii_id(F.col("t"))).collect()] == [12, None, None]


def test_a_year_beyond_64_bits_is_unknown(spark):
    rows = spark.createDataFrame([(1, 1e20, "a"), (2, 1999.0, "b")], "movie_id long, year_of_release double, title string")
    assert [tuple(r) for r in clean_titles(rows).collect()] == [(2, 1999, "b")]


def test_the_greatest_ratings_can_be_summed(spark):
    top = 2**63 - 1
    day = dt.datetime(2005, 1, 1)
    ratings = spark.createDataFrame(
        [(1, 1, top, day), (1, 2, top, day), (2, 1, 4, day), (2, 2, -3, day)],
        "movie_id long, user_id long, rating long, date timestamp_ntz",
    )
    titles = spark.createDataFrame([(1, 1999, "a"), (2, 1999, "b")], "movie_id long, year_of_release long, title string")
    for rows in (summarize_via_movie_totals(ratings, titles), summarize_titles(enrich_ratings(ratings, titles))):
        assert {r.title: (r.avg_rating, r.votes_number) for r in rows.collect()} == {"a": (float(top), 2), "b": (0.5, 2)}


def test_ratings_of_an_unknown_shard_stop_the_ingest(spark):
    run = new_run(spark, "shard")
    lines = [("ratings_7.txt", i, text) for i, text in enumerate(["1:", "5,4,2005-01-01"], 1)]
    rows = spark.createDataFrame(lines, "file_name string, line_no long, line string").withColumn("line_id", F.col("line_no"))
    with pytest.raises(Exception, match="No known shard: ratings_7.txt"):
        ingest.stage_rating_lines(spark, rows, run.child("stage"))


def test_greatest_earlier_date_matches_a_plain_loop(spark):
    rows = [(t, (t * 7919) % 1009 if t % 5 else None) for t in range(0, 900, 3)]
    got = {r.t: r.earlier for r in lake_streams.greatest_earlier_date(spark.createDataFrame(rows, "t long, d long")).collect()}
    assert got == {t: max((d for s, d in rows if s < t and d is not None), default=None) for t, _ in rows}
    assert lake_streams.greatest_earlier_date(spark.createDataFrame([], "t long, d long")).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_a_row_exactly_thirty_days_behind_is_on_time_in_every_zone(spark, zone):
    run = new_run(spark, "zone")
    newest = dt.datetime(2004, 4, 10)
    behind = newest - dt.timedelta(days=30)
    late = behind - dt.timedelta(microseconds=1)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for i, date in enumerate([newest, behind, late]):
            row = (1, i, 5, date, 1, dt.datetime(2004, 5, 1 + i))
            spark.createDataFrame([row], lake_streams.LAKE_SCHEMA).coalesce(1).write.parquet(run.child(f"in/{i}"))
            lake_streams.stream_daily_votes_into(spark, run.child("in/*/*.parquet"), run.child("out"), run.child("ck"))
        days = {r.day: (r.votes, r.late_rows) for r in lake_streams.daily_votes_result(spark, run.child("out")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == {newest.date(): (1, 0), behind.date(): (1, 0), late.date(): (0, 1)}


def test_history_is_the_same_whatever_the_order_of_loads(spark):
    run = new_run(spark, "versions")
    # Invented loads: the rating changes, stays, becomes unknown and comes back.
    loads = [(1, 1, r, None, dt.datetime(2004, 1, 1 + i)) for i, r in enumerate([3, 4, 4, None, None, 4])]
    schema = "user_id long, movie_id long, rating long, date timestamp_ntz, loaded_at timestamp_ntz"
    for part in (loads[3:], loads[:2], loads[1:3]):
        history.extend_rating_history(spark, run.table("h"), spark.createDataFrame(part, schema), run.child("staging"))
    got = history.rating_versions(spark.table(run.table("h"))).orderBy("version").collect()
    days = [(r.rating, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got]
    assert days == [(3, 1, 2), (4, 2, 4), (None, 4, 6), (4, 6, None)]


def test_erasing_finds_malformed_lines_and_nothing_twice(spark):
    run, again = new_run(spark, "erase"), new_run(spark, "erase_again")
    # Invented lines: user 7 in several spellings, among lines that must stay.
    gone = ["7,5,2004-01-01", " 007 ,x", "７", "7,,,"]
    kept = ["7:", "77,5,2004-01-01", "x7,5,2004-01-01", "", "0,1,2004-01-01"]
    lines = [(i, "ratings_1.txt", i, text) for i, text in enumerate(kept[:1] + gone + kept[1:], 1)]
    text = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")
    moment = dt.datetime(2004, 1, 1)
    stored = spark.createDataFrame([(1, u, 3, moment, 2, moment) for u in (7, 8)], lake_streams.LAKE_SCHEMA)
    titles = spark.createDataFrame([(7, 2000, "Made up")], "movie_id long, year_of_release long, title string")
    ids = spark.createDataFrame([(7,)], "erased long")
    report = {tuple(r) for r in erasure.erase_to(text, stored, titles, ids, run).collect()}
    assert report == {("text", 1, 9, 4, 1), ("lake", 2, 2, 1, 1)}
    rest = lake.rating_lines(spark, run.path), lake.lake_ratings(spark, run.path)
    assert [r.line for r in rest[0].orderBy("line_id").collect()] == kept
    assert {(r.erased, r.users) for r in erasure.erase_to(*rest, titles, ids, again).collect()} == {(0, 0)}
    assert spark.table(run.table("title_summary")).first().votes_number == 2


def test_a_target_named_by_options_is_not_replaced(spark):
    path = new_run(spark, "options").child("summary")
    create_table_once(spark.range(3), None, "parquet", path=path)
    with pytest.raises(Exception, match="(?i)already exists"):
        create_table_once(spark.range(5), None, "parquet", path=path)
    assert spark.read.parquet(path).count() == 3


def test_a_named_database_keeps_one_summary(spark):
    folder = data_dir("sf0.001")
    database = new_run(spark, "named").database
    first = summaries.title_summary(spark, folder, database).count()
    assert summaries.title_summary(spark, folder, database).count() == first > 0
    assert sorted(t.name for t in spark.catalog.listTables(database)) == ["enriched_ratings", "title_summary"]


def test_labels_cross_a_long_chain_in_few_rounds(spark):
    run = new_run(spark, "chain")
    links = [(u, m) for u in range(1, 60) for m in (u, u + 1)] + [(100, 200)]
    edges = spark.createDataFrame(links, "user_id long, movie_id long")
    movies, users = graph.label_components(spark, edges, run, 2)
    assert {r.movie_id: r.label for r in movies.collect()} == {m: 1 for m in range(1, 61)} | {200: 200}
    assert {r.user_id: r.label for r in users.collect()} == {u: 1 for u in range(1, 60)} | {100: 200}
    assert len(list(Path(run.path.removeprefix("file:")).glob("labels_*"))) <= 9
