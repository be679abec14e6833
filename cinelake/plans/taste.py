"""Clusters of users with similar taste, each user scored by how well they fit.

A user's vector holds how far they rate each movie from their own mean, scaled to length
1.  K-means starts from a split by opinions of the most-rated movies.  Distances come from
the lengths of vectors and centres and their products, so a user costs as much as they
have ratings, however many movies there are.  Every step reads the packed vectors once and
sends back one number for each movie and cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators.products import packed_rows
from cinelake.plans.lake_reports import current_user_ratings
from cinelake.workspace import new_run

CLUSTERS = 10
# The steps end once this share of users, at most, is nearer to another cluster.
MISPLACED = 0.005
# A silhouette below this, not just below 0, counts as misplaced.
NEARLY_ZERO = -0.0005
# Squared distances below this are rounding errors.
SAME = 1e-12

Centres = tuple[np.ndarray, np.ndarray]


def taste_vectors(ratings: DataFrame) -> DataFrame:
    """``user_id``, ``item`` and ``value`` of vectors with length 1, or 0 for users who rate all alike."""
    # A user has one current rating for each movie, so the window holds a catalogue at most.
    of_user = Window.partitionBy("user_id")
    centred = ratings.select("user_id", "movie_id", (F.col("rating") - F.avg("rating").over(of_user)).alias("value"))
    length = F.sqrt(F.sum(F.col("value") * F.col("value")).over(of_user))
    return centred.select("user_id", F.col("movie_id").alias("item"), F.when(length > 0, F.col("value") / length).otherwise(0.0).alias("value"))


def first_cluster() -> Column:
    """A cluster from 0 to 9 by opinions of the three most-rated movies.

    It refines the split into users who rated the most-rated movie above their mean, its
    other raters and the rest.  K-means only improves on it.
    """

    def opinion(place: int) -> Column:
        value = F.get(F.filter("row", lambda e: e["place"] == place), 0)["value"]
        return F.when(value.isNull(), 2).when(value > 0, 0).otherwise(1)

    pair = 3 * opinion(0) + opinion(1)
    return F.when((pair == 8) & (opinion(2) < 2), 9).otherwise(pair).cast("int")


def _distances(places: np.ndarray, values: np.ndarray, starts: np.ndarray, centres: Centres) -> np.ndarray:
    """Squared distances of vectors (each with an entry or more) to all centres."""
    means, lengths = centres
    products = np.add.reduceat(means.T[places] * values[:, None], starts, axis=0)
    squares = np.add.reduceat(values * values, starts)
    distances = np.maximum(squares[:, None] - 2 * products + lengths, 0)
    return np.where(distances < SAME, 0, distances)


def silhouettes(distances: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How much nearer each vector is to its own centre than to the next, from -1 to 1."""
    rows = np.arange(len(labels))
    own, others = np.sqrt(distances[rows, labels]), distances.copy()
    others[rows, labels] = np.inf
    nearest = np.sqrt(others.min(axis=1))
    larger = np.maximum(own, nearest)
    usable = np.isfinite(nearest) & (larger > 0)
    return np.divide(np.where(usable, nearest - own, 0), larger, out=np.zeros(len(labels)), where=usable)


def _labelled(batches: Iterator[pa.RecordBatch], before: Centres | None) -> Iterator[tuple]:
    """Batches with their vectors and labels: the first clusters, or the nearest of the centres ``before``."""
    for batch in batches:
        if batch.num_rows:
            offsets = batch.column("places").offsets.to_numpy()
            places, values = (batch.column(c).flatten().to_numpy() for c in ("places", "values"))
            vectors = places, values, offsets[:-1] - offsets[0]
            yield batch, vectors, batch.column("start").to_numpy() if before is None else _distances(*vectors, before).argmin(axis=1)


def _step(before: Centres | None, centres: Centres | None) -> Callable:
    """Sums of the vectors newly assigned to each cluster.

    Cells from 0 on belong to clusters and movies, in that order.  Cell -1 counts the
    misplaced users, and the ones below count each cluster's members.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (places, values, starts), labels in _labelled(batches, before):
            misplaced = 0
            if centres is not None:
                distances = _distances(places, values, starts, centres)
                misplaced = int((silhouettes(distances, labels) < NEARLY_ZERO).sum())
                labels = distances.argmin(axis=1)
            sizes = np.diff(np.append(starts, len(places)))
            cells, at = np.unique(places.astype(np.int64) * CLUSTERS + np.repeat(labels, sizes), return_inverse=True)
            members = np.bincount(labels, minlength=CLUSTERS)
            cells = np.concatenate([cells, [-1], -2 - np.arange(CLUSTERS)])
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.concatenate([np.bincount(at, values), [misplaced], members]))], ["cell", "total"])

    return step


def _scorer(before: Centres | None, centres: Centres) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors, labels in _labelled(batches, before):
            distances = _distances(*vectors, centres)
            columns = [batch.column("user_id"), pa.array(labels.astype(np.int32) + 1), pa.array(silhouettes(distances, labels)), pa.array(distances.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["user_id", "cluster", "silhouette", "distance"])

    return score


SCORED = "user_id long, cluster int, silhouette double, distance double"


def cluster_tastes(ratings: DataFrame, folder: str) -> DataFrame:
    """``user_id``, ``cluster`` (1 to 10) and ``silhouette`` of all users of ``ratings``.

    ``ratings`` has one row for each ``user_id`` and ``movie_id``, with a non-null
    ``rating``.  All ten clusters are used if there are as many different vectors.
    ``folder`` must be new.  The movies are a catalogue, of which the driver and each task
    hold two numbers for each cluster.
    """
    catalogue, rows = packed_rows(taste_vectors(ratings), folder)
    movies = catalogue.count()
    vectors = rows.select("user_id", first_cluster().alias("start"), F.col("row.place").alias("places"), F.col("row.value").alias("values"))

    def advance(before: Centres | None, centres: Centres | None) -> tuple[Centres, int, int]:
        """The means of the next clusters, the misplaced users of the current ones and all users."""
        sums = vectors.mapInArrow(_step(before, centres), "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        cells, totals = (sums.column(c).to_numpy() for c in ("cell", "total"))
        means, members = np.zeros((movies, CLUSTERS)), np.zeros(CLUSTERS)
        means.ravel()[cells[cells >= 0]] = totals[cells >= 0]
        members[-2 - cells[cells < -1]] = totals[cells < -1]
        means = (means / np.maximum(members, 1)).T
        # An empty cluster is infinitely far from everyone.
        return (means, np.where(members > 0, (means * means).sum(axis=1), np.inf)), int(totals[cells == -1].sum()), int(members.sum())

    before, (centres, _, users) = None, advance(None, None)
    while users:
        following, misplaced, _ = advance(before, centres)
        empty = np.flatnonzero(np.isinf(centres[1]))
        if len(empty):
            # The user who fits worst starts the first empty cluster.
            scored = vectors.mapInArrow(_scorer(before, centres), SCORED)
            worst = scored.orderBy(F.desc("distance"), "user_id").first()
            if worst.distance > 0:
                seed = vectors.where(F.col("user_id") == worst.user_id).first()
                means, lengths = centres[0].copy(), centres[1].copy()
                means[empty[0]] = 0
                means[empty[0], seed["places"]] = seed["values"]
                lengths[empty[0]] = np.dot(seed["values"], seed["values"])
                before = means, lengths
                centres = advance(before, before)[0]
                continue
        if misplaced <= MISPLACED * users:
            break
        before, centres = centres, following
    return vectors.mapInArrow(_scorer(before, centres), SCORED).select("user_id", "cluster", "silhouette")


def user_taste_clusters_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users of the lake in ten clusters of similar taste."""
    current = current_user_ratings(spark, data_dir).where(F.col("rating").isNotNull())
    return cluster_tastes(current, new_run(spark, "tastes").path)
