"""Tables switched to new versions: dashboards and redelivered files, also when a run stops midway."""

from __future__ import annotations

import pytest

from cinelake.plans import deliveries
from cinelake.workspace import new_run

RATINGS = "movie_id bigint, user_id bigint, rating bigint, date timestamp_ntz"
TITLES = "movie_id bigint, year_of_release bigint, title string"
NAMES = ["enriched_ratings", "title_summary", "top_rated", "most_voted"]


class Stopped(Exception):
    pass


def _contents(spark, database):
    return {name: sorted(map(str, spark.table(f"{database}.{name}").collect())) for name in NAMES}


def _lines(spark, files):
    """Raw lines of small invented files."""
    rows = [(1000 * f + i, name, i, line) for f, (name, lines) in enumerate(files.items()) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_a_redelivered_file_replaces_only_its_own_rows(spark, monkeypatch):
    run = new_run(spark, "delivery_test")

    def state():
        ratings = sorted((r.file_name, r.movie_id, r.user_id, r.rating) for r in deliveries.delivered_ratings(spark, run.database).collect())
        return ratings, sorted((r.file_name, r.line) for r in deliveries.delivered_rejects(spark, run.database).collect())

    def load(files):
        deliveries.load_delivery(spark, _lines(spark, files), run.database, run.child("lake"))

    one, two, empty = "mr_001_1.txt", "mr_001_2.txt", "mr_001_3.txt"
    same = "7,4,2001-02-03"
    load({one: ["5:", same, same, "bad"], two: ["5:", same], empty: ["6:", same]})
    first = state()
    assert first == ([(one, 5, 7, 4), (one, 5, 7, 4), (two, 5, 7, 4), (empty, 6, 7, 4)], [(one, "bad")])
    load({two: ["5:", same]})  # unchanged
    assert state() == first

    corrected = {one: ["5:", same, "8,x,2001-02-03"], empty: ["6:"]}

    def stop(*_):
        raise Stopped

    monkeypatch.setattr(deliveries, "switch_tables", stop)
    with pytest.raises(Stopped):
        load(corrected)
    assert state() == first
    monkeypatch.undo()
    load(corrected)
    assert state() == ([(one, 5, 7, 4), (two, 5, 7, 4)], [(one, "8,x,2001-02-03")])
