"""Streaming jobs on small hand-made arrivals, checked against batch answers."""

from __future__ import annotations

import datetime as dt
import uuid


from cinelake.streaming import lake_streams
from cinelake.workspace import new_run

SCHEMA = lake_streams.LAKE_SCHEMA


def day(d: int) -> dt.datetime:
    return dt.datetime(2004, 1, 1) + dt.timedelta(days=d)


def at(d: int, h: int = 12) -> dt.datetime:
    return day(d) + dt.timedelta(hours=h)


# Arrivals in loaded_at order, one list per file.  Rows are made up for the
# test: exact repeats split over files, a load time shared across a file
# boundary, null ratings and dates, and rows far behind the newest date.
ARRIVALS = [
    [(1, 10, 5, day(0), 1, at(0)), (1, 10, 5, day(0), 1, at(0)), (2, 11, None, day(1), 2, at(1))],
    [(2, 11, None, day(1), 2, at(1)), (3, 12, 4, day(40), 3, at(40)), (1, 12, 2, None, 1, at(41))],
    [(1, 10, 3, day(2), 1, at(41)), (2, 13, 1, day(45), 2, at(45)), (2, 13, 1, day(45), 2, at(45))],
    [(3, 14, 5, day(5), 4, at(46)), (3, 10, 4, day(70), 4, at(70)), (1, 10, 4, day(2), 1, at(70))],
]


def land(spark, folder: str, batches) -> None:
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/f_{uuid.uuid4().hex}")


def all_rows():
    return [r for batch in ARRIVALS for r in batch]


def test_movie_votes_survive_a_restart(spark):
    run = new_run(spark, "t_stream_votes")
    src, table = run.child("in"), run.table("votes")
    glob = f"{src}/*/*.parquet"
    land(spark, src, ARRIVALS[:2])
    lake_streams.stream_movie_votes_into(spark, glob, table, run.child("ck"))
    land(spark, src, ARRIVALS[2:])
    lake_streams.stream_movie_votes_into(spark, glob, table, run.child("ck"))
    got = {r.movie_id: (r.rows, r.votes, r.rating_sum) for r in spark.table(table).collect()}
    want = {}
    for m, _, r, *_ in all_rows():
        rows, votes, s = want.get(m, (0, 0, None))
        want[m] = (rows + 1, votes + (r is not None), (s or 0) + r if r is not None else s)
    assert got == want


def test_dedup_passes_each_distinct_row_once(spark):
    run = new_run(spark, "t_stream_dedup")
    src, out = run.child("in"), run.child("out")
    glob = f"{src}/*/*.parquet"
    land(spark, src, ARRIVALS[:3])
    lake_streams.stream_dedup_into(spark, glob, out, run.child("ck"))
    land(spark, src, ARRIVALS[3:])
    lake_streams.stream_dedup_into(spark, glob, out, run.child("ck"))
    got = [tuple(r) for r in spark.read.parquet(out).select(*lake_streams.LAKE_COLUMNS).collect()]
    assert sorted(got, key=repr) == sorted(set(all_rows()), key=repr)


def test_daily_votes_mark_late_rows_exactly(spark):
    run = new_run(spark, "t_stream_daily")
    src, root = run.child("in"), run.child("out")
    glob = f"{src}/*/*.parquet"
    land(spark, src, ARRIVALS[:2])
    lake_streams.stream_daily_votes_into(spark, glob, root, run.child("ck"))
    land(spark, src, ARRIVALS[2:])
    lake_streams.stream_daily_votes_into(spark, glob, root, run.child("ck"))
    got = {r.day: (r.votes, r.late_rows) for r in lake_streams.daily_votes_result(spark, root).collect()}
    # Brute force: M for a row is the greatest date among rows loaded strictly earlier.
    rows = [r for r in all_rows() if r[3] is not None]
    want = {}
    for m_id, u, rating, d, shard, t in rows:
        earlier = [x[3] for x in rows if x[5] < t]
        late = bool(earlier) and d < max(earlier) - dt.timedelta(days=30)
        votes, lates = want.get(d.date(), (0, 0))
        want[d.date()] = (votes + (not late and rating is not None), lates + late)
    assert got == want
    late_rows = spark.read.parquet(f"{root}/late").count()
    assert late_rows == sum(v[1] for v in want.values()) > 0


def test_daily_votes_keep_what_they_read_several_times(spark, monkeypatch):
    run = new_run(spark, "t_stream_daily_kept")
    land(spark, run.child("in"), ARRIVALS[:1])
    seen, plain = [], lake_streams.greatest_earlier_date

    def watched(times):
        seen.append((times, times.is_cached))
        return plain(times)

    monkeypatch.setattr(lake_streams, "greatest_earlier_date", watched)
    lake_streams.stream_daily_votes_into(spark, run.child("in/*/*.parquet"), run.child("out"), run.child("ck"))
    assert seen and all(kept for _, kept in seen)
    assert not any(times.storageLevel.useMemory or times.storageLevel.useDisk for times, _ in seen)


def test_current_ratings_stream_matches_the_batch_winner(spark):
    run = new_run(spark, "t_stream_current")
    src, table = run.child("in"), run.table("current")
    glob = f"{src}/*/*.parquet"
    land(spark, src, ARRIVALS)
    lake_streams.stream_current_ratings_into(spark, glob, table, run.child("stage"), run.child("ck"))
    got = {(r.user_id, r.movie_id): (r.rating, r.date, r.loaded_at) for r in spark.table(table).collect()}
    want = {}
    low = dt.datetime.min
    for m, u, rating, d, shard, t in all_rows():
        key = (t, d or low, rating if rating is not None else -1)
        if (u, m) not in want or key > want[(u, m)][0]:
            want[(u, m)] = (key, (rating, d, t))
    assert got == {k: v[1] for k, v in want.items()}


def test_title_summary_stream(spark):
    run = new_run(spark, "t_stream_summary")
    src, table = run.child("in"), run.table("summary")
    titles = spark.createDataFrame(
        [(1, 1999, "A"), (2, 1999, "A"), (3, 2001, None)], "movie_id bigint, year_of_release bigint, title string"
    )
    land(spark, src, ARRIVALS)
    lake_streams.stream_title_summary_into(spark, f"{src}/*/*.parquet", titles, table, run.child("ck"))
    got = {(r.title, r.year_of_release): (r.votes_number, r.avg_rating) for r in spark.table(table).collect()}
    a = [r[2] for r in all_rows() if r[0] in (1, 2) and r[2] is not None]
    n = [r[2] for r in all_rows() if r[0] == 3 and r[2] is not None]
    assert got[("A", 1999)] == (len(a), round(sum(a) / len(a) + 1e-12, 2))
    assert got[(None, 2001)] == (len(n), round(sum(n) / len(n) + 1e-12, 2))
