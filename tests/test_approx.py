"""Approximate statistics stay within their stated error of exact answers."""

from __future__ import annotations

import math

import duckdb

from cinelake.plans import approx, summaries
from tests.oracle import assert_same_rows, data_dir, duckdb_rows


def test_distinct_users_per_title_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {(r.title, r.year_of_release): r.users for r in summaries.distinct_users_per_title(spark, folder).collect()}
    got = approx.approx_distinct_users_per_title(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.title, r.year_of_release)]
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(r.users_estimate - n) <= allowed


def test_distinct_users_total_within_two_percent(spark):
    folder = data_dir("sf0.01")
    row = approx.approx_distinct_users_total(spark, folder).collect()[0]
    parsed = summaries.parsed_ratings(spark, folder).select("user_id").collect()
    lake_users = duckdb.sql(f"SELECT user_id FROM '{folder}/lake_ratings.parquet'").fetchall()
    exact = len({r.user_id for r in parsed} | {r[0] for r in lake_users})
    assert abs(row.users_estimate - exact) <= 0.02 * exact
    assert row.rows == len(parsed) + len(lake_users)


def test_activity_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    _, rows = duckdb_rows("SELECT count(*) AS n FROM lake_ratings GROUP BY user_id ORDER BY n", folder)
    counts = [r[0] for r in rows]
    n = len(counts)
    for r in approx.approx_user_activity_quantiles(spark, folder).collect():
        target = min(max(math.ceil(r.p * n), 1), n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert r.count_at_p in counts[lo - 1:hi]


def test_heavy_hitters(spark):
    folder = data_dir("odd")
    sql = """SELECT movie_id, count(*) AS rows_estimate FROM lake_ratings GROUP BY movie_id
             HAVING count(*) >= 0.01 * (SELECT count(*) FROM lake_ratings)"""
    assert_same_rows(approx.approx_heavy_hitter_movies(spark, folder), sql, folder)
