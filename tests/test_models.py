"""Rating models checked against exact numpy solutions and simple baselines."""

from __future__ import annotations

import duckdb
import numpy as np

from cinelake.plans import graph
from tests.oracle import data_dir


def _lake(folder):
    return duckdb.sql(
        f"SELECT user_id, movie_id, rating, date FROM '{folder}/lake_ratings.parquet' WHERE rating IS NOT NULL"
    ).fetchnumpy()


def test_components_match_union_find(spark):
    folder = data_dir("odd")
    d = _lake(folder)
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in zip(d["user_id"], d["movie_id"]):
        a, b = find(("u", u)), find(("m", m))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        movies = [n[1] for n in members if n[0] == "m"]
        users = [n for n in members if n[0] == "u"]
        for m in movies:
            want[m] = (min(movies), len(movies), len(users))
    got = {r.movie_id: (r.component, r.movies, r.users) for r in graph.rating_graph_components(spark, folder).collect()}
    assert got == want
