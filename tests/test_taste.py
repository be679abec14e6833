"""Taste clusters: scores recomputed from the clusters alone, and tiny tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.plans import taste
from cinelake.plans.lake_reports import current_user_ratings
from cinelake.workspace import new_run
from tests.oracle import data_dir

RATINGS = "user_id long, movie_id long, rating long"


def _vectors(rows):
    users, movies = (sorted({r[i] for r in rows}) for i in (0, 1))
    at = {m: i for i, m in enumerate(movies)}, {u: i for i, u in enumerate(users)}
    values, rated = np.zeros((len(users), len(movies))), np.zeros((len(users), len(movies)), bool)
    for user, movie, rating in rows:
        values[at[1][user], at[0][movie]] = rating
        rated[at[1][user], at[0][movie]] = True
    deviations = np.where(rated, values - (values.sum(axis=1) / rated.sum(axis=1))[:, None], 0)
    lengths = np.linalg.norm(deviations, axis=1, keepdims=True)
    return users, rated, deviations, np.divide(deviations, lengths, out=np.zeros_like(deviations), where=lengths > 0)


def _distances(vectors, labels):
    """From each vector to the mean of each label's vectors."""
    means = [vectors[labels == k].mean(axis=0) for k in np.unique(labels)]
    return np.stack([np.linalg.norm(vectors - m, axis=1) for m in means], axis=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_fit_better_than_a_split_by_one_movie(spark, scale):
    folder = data_dir(scale)
    rows = [tuple(r) for r in current_user_ratings(spark, folder).where("rating is not null").select("user_id", "movie_id", "rating").collect()]
    users, rated, deviations, vectors = _vectors(rows)
    got = {r.user_id: (r.cluster, r.silhouette) for r in taste.user_taste_clusters_scored(spark, folder).collect()}
    assert sorted(got) == users
    labels, scores = (np.array([got[u][i] for u in users]) for i in (0, 1))
    assert set(labels) == set(range(1, 11))
    distances, rank = _distances(vectors, labels), np.arange(len(users))
    own = distances[rank, labels - 1]
    distances[rank, labels - 1] = np.inf
    other = distances.min(axis=1)
    assert np.allclose(scores, (other - own) / np.maximum(other, own), atol=1e-6)
    assert (scores >= -0.001).mean() >= 0.99
    top = rated.sum(axis=0).argmax()
    split = np.where(deviations[:, top] > 0, 0, np.where(rated[:, top], 1, 2))
    apart = _distances(vectors, split)[rank, np.unique(split, return_inverse=True)[1]]
    assert (own**2).sum() <= (apart**2).sum()


def test_few_users(spark):
    # Users 1 to 12 like a movie of their own best; 13 repeats 1, and 14 and 15 rate all alike.
    rows = [(u, m, 5 if m == (u - 1) % 12 else 2) for u in range(1, 14) for m in range(12)] + [(14, 0, 3), (15, 1, 4), (15, 2, 4)]
    clusters = lambda table: taste.cluster_tastes(table, new_run(spark, "taste_test").path).collect()
    table = spark.createDataFrame(rows, RATINGS)
    found = clusters(table)
    assert len(found) == 15 and {r.cluster for r in found} == set(range(1, 11))
    same = {r.user_id: (r.cluster, r.silhouette) for r in found}
    assert same[1] == same[13] and same[14] == same[15]
    alone = clusters(table.where(F.col("user_id") == 14))
    assert [(r.user_id, r.silhouette) for r in alone] == [(14, 0.0)]
    assert clusters(table.limit(0)) == []
