"""Connected components of the bipartite user-movie rating graph.

Min-label propagation over movies.  Every movie starts labelled with its own
id.  In a round, each user takes the smallest label among its movies and each
movie the smallest label among its users.  Then each movie takes the label of the
movie that its label names, so labels cross a long chain in leaps, not one link a
round.  When they stop changing, every movie carries the smallest movie id of its
component, whatever the processing order.

The edges are stored once as a table bucketed by user, so a round is one scan:
the per-user minimum is a window within each bucket (no shuffle) and only the
small per-movie minimum is shuffled.  Movie labels form a bounded catalogue
and reach the scan through a size-checked broadcast; each round's labels are
written out to cut the lineage.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators.joins import join_dimension
from cinelake.sources import lake
from cinelake.workspace import Run, new_run


def rating_edges(ratings: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id) links of rows with a rating."""
    return ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id").distinct()


def label_components(spark: SparkSession, edges: DataFrame, run: Run, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Return (movie labels, user labels) at convergence."""
    edge_table = run.table("rating_edges")
    edges.repartition(buckets, "user_id").write.mode("overwrite").bucketBy(buckets, "user_id").sortBy("user_id").saveAsTable(edge_table)
    stored = spark.table(edge_table)
    labels = stored.select("movie_id").distinct().withColumn("label", F.col("movie_id"))
    path = run.child("labels_0")
    labels.write.mode("overwrite").parquet(path)
    labels = spark.read.parquet(path)
    per_user = Window.partitionBy("user_id")
    for round_no in itertools.count(1):
        tagged = join_dimension(stored, labels, "movie_id")
        spread = tagged.withColumn("user_label", F.min("label").over(per_user))
        near = run.child(f"near_labels_{round_no}")
        spread.groupBy("movie_id").agg(F.min("user_label").alias("near")).write.mode("overwrite").parquet(near)
        near_labels = spark.read.parquet(near)
        named = near_labels.select(F.col("movie_id").alias("near"), F.col("near").alias("label"))
        new_labels = join_dimension(near_labels, named, "near").select("movie_id", "label")
        path = run.child(f"labels_{round_no}")
        new_labels.write.mode("overwrite").parquet(path)
        new_labels = spark.read.parquet(path)
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "movie_id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    users = join_dimension(stored, labels, "movie_id").groupBy("user_id").agg(F.min("label").alias("label"))
    return labels, users


def component_sizes(movie_labels: DataFrame, user_labels: DataFrame) -> DataFrame:
    """Per movie: its component and the component's movie and user counts."""
    movies = movie_labels.groupBy("label").agg(F.count(F.lit(1)).alias("movies"))
    users = user_labels.groupBy("label").agg(F.count(F.lit(1)).alias("users"))
    sizes = movies.join(users, "label", "left").fillna(0, ["users"])
    return join_dimension(movie_labels, sizes, "label").select(
        "movie_id", F.col("label").alias("component"), "movies", "users"
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the graph linking users to the movies they rated."""
    run = new_run(spark, "components")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    movies, users = label_components(spark, rating_edges(lake.lake_ratings(spark, data_dir)), run, buckets)
    return component_sizes(movies, users)
