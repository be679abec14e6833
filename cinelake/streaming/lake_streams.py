"""Streaming jobs over lake rating rows arriving as Parquet files.

The source is a folder (or glob) of Parquet files holding lake rows, arriving
in ``loaded_at`` order.  Each job reads it with ``maxFilesPerTrigger``, keeps
its progress and state in a checkpoint folder, and writes results so that a
restart (or a replayed micro-batch) neither loses nor repeats anything:

* aggregates keep Spark's own state store and rewrite a small result table
  per batch (movies and titles form a bounded catalogue);
* de-duplication uses a watermark on ``loaded_at``: exact repeats share
  their ``loaded_at``, so state older than the watermark can be dropped;
* keyed merges are idempotent upserts;
* the late-row stream writes each batch's output under its batch id, so a
  replay overwrites instead of appending twice.

``run_until_caught_up`` processes what is available and returns, which is how
a scheduled job or a test drives the stream; the same queries also run with
a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cinelake.functions.ratings import day_of, event_time, exact_sum, ntz_micros
from cinelake.operators.joins import broadcast_if_bounded
from cinelake.operators.summary import finish_summary
from cinelake.plans.lake_reports import merge_current_ratings

LAKE_SCHEMA = (
    "movie_id bigint, user_id bigint, rating bigint, date timestamp_ntz, shard int, loaded_at timestamp_ntz"
)
LAKE_COLUMNS = ("movie_id", "user_id", "rating", "date", "shard", "loaded_at")
LATE_AFTER_DAYS = 30
MICROS_PER_DAY = 86_400_000_000
TIME_SLICES = 64
STATE_SCHEMA = "last_t long, before_last long, greatest long"


def lake_stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    """Lake rows as a stream, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(LAKE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the query, process everything available, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_movie_votes_into(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Keep per-movie rows, votes, rating sum and mean in ``table``."""
    totals = lake_stream(spark, source, files_per_batch).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("rating").alias("votes"), F.sum("rating").alias("rating_sum")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("movie_id", "rows", "votes", "rating_sum", (F.col("rating_sum") / F.col("votes")).alias("avg_rating"))
        out.write.mode("overwrite").format("parquet").saveAsTable(table)

    run_until_caught_up(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def stream_title_summary_into(
    spark: SparkSession, source: str, clean_titles: DataFrame, table: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Maintain the title summary in ``table`` from streaming lake rows and fixed titles."""
    titles = broadcast_if_bounded(clean_titles.select("movie_id", "title", "year_of_release"))
    grouped = lake_stream(spark, source, files_per_batch).join(titles, "movie_id").groupBy("title", "year_of_release").agg(
        F.count("rating").alias("votes_number"), exact_sum(F.col("rating")).alias("rating_sum")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish_summary(batch).write.mode("overwrite").format("parquet").saveAsTable(table)

    run_until_caught_up(grouped.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def stream_dedup_into(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Pass each distinct lake row on once, appending to Parquet at ``output``.

    The file sink commits each batch exactly once through its own log.
    """
    rows = lake_stream(spark, source, files_per_batch)
    timed = rows.withColumn("_event_time", event_time(F.col("loaded_at")))
    # Exact repeats share loaded_at and the stream arrives in loaded_at order,
    # so a key older than the watermark can never repeat: its state is dropped.
    distinct = timed.withWatermark("_event_time", "1 second").dropDuplicates([*LAKE_COLUMNS, "_event_time"])
    writer = distinct.drop("_event_time").writeStream.outputMode("append").format("parquet").option("path", output)
    run_until_caught_up(writer, checkpoint)


def stream_current_ratings_into(
    spark: SparkSession, source: str, table: str, staging: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Upsert each micro-batch into the keyed current-ratings table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_current_ratings(spark, table, batch, f"{staging}/batch-{batch_id}")

    run_until_caught_up(lake_stream(spark, source, files_per_batch).writeStream.foreachBatch(merge), checkpoint)


def greatest_earlier_date(times: DataFrame) -> DataFrame:
    """Add ``earlier`` to rows of distinct ``t``: the greatest ``d`` of all rows with a smaller ``t``.

    Load times are nearly unique, so no single task may sort them.  They are cut into
    slices of about equal size; each takes its own running maximum and that of the
    slices before it.
    """
    cuts = times.agg(F.percentile_approx("t", [i / TIME_SLICES for i in range(1, TIME_SLICES)])).first()[0] or [0]
    sliced = times.withColumn("slice", F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col("t"))))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    tops = sliced.groupBy("slice").agg(F.max("d").alias("top"))  # one row per slice
    tops = tops.select("slice", F.max("top").over(before.orderBy("slice")).alias("top"))
    in_slice = F.max("d").over(before.partitionBy("slice").orderBy("t"))
    return sliced.join(F.broadcast(tops), "slice").select("t", "d", F.greatest(in_slice, "top").alias("earlier"))


def _latest(*dates: int | None) -> int | None:
    return max((d for d in dates if d is not None), default=None)


def stream_daily_votes_into(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Daily votes from a stream, sending rows over 30 days behind to a side table.

    A row is late if its date is over 30 days before the greatest date among rows
    loaded strictly before it.  Times are compared as microseconds, so the session's
    time zone has no effect.

    Per batch, under ``<root>``: ``daily/batch_id=N`` (day, votes, late_rows) and
    ``late/batch_id=N`` (the late rows).  What later batches need to know is one row:
    the last load time, the greatest date before it and the greatest of all.  Batches
    write it to two folders in turn, so a replayed batch still finds its predecessor's.
    Everything is overwritten on replay, so restarts give the same result.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("date is not null and loaded_at is not null")
        rows = rows.withColumn("t", ntz_micros(F.col("loaded_at"))).withColumn("d", ntz_micros(F.col("date")))
        last_t = before_last = greatest = None
        if batch_id > 0:
            last_t, before_last, greatest = spark.read.schema(STATE_SCHEMA).parquet(f"{root}/state/{(batch_id - 1) % 2}").first()

        # Each of these is read several times, so it is kept until the batch is done.
        times = rows.groupBy("t").agg(F.max("d").alias("d")).persist()
        marks = greatest_earlier_date(times).persist()
        known = F.when(F.col("t") == F.lit(last_t), F.lit(before_last)).otherwise(F.lit(greatest)).cast("long")
        limit = F.greatest("earlier", known) - LATE_AFTER_DAYS * MICROS_PER_DAY
        late = F.coalesce(F.col("d") < F.col("limit"), F.lit(False))
        tagged = rows.join(marks.select("t", limit.alias("limit")), "t").select(*LAKE_COLUMNS, late.alias("late")).persist()
        try:
            tagged.where("late").select(*LAKE_COLUMNS).write.mode("overwrite").parquet(f"{root}/late/batch_id={batch_id}")
            tagged.groupBy(day_of(F.col("date")).alias("day")).agg(
                F.count(F.when(~F.col("late"), F.col("rating"))).alias("votes"), F.count_if(F.col("late")).alias("late_rows")
            ).write.mode("overwrite").parquet(f"{root}/daily/batch_id={batch_id}")
            t, earlier, d = marks.agg(F.max("t"), F.max_by("earlier", "t"), F.max("d")).first()
        finally:
            for kept in (tagged, marks, times):
                kept.unpersist()
        if t is not None:
            before_last = _latest(earlier, before_last if t == last_t else greatest)
            last_t, greatest = t, _latest(d, greatest)
        state = spark.createDataFrame([(last_t, before_last, greatest)], STATE_SCHEMA)
        state.coalesce(1).write.mode("overwrite").parquet(f"{root}/state/{batch_id % 2}")

    run_until_caught_up(lake_stream(spark, source, files_per_batch).writeStream.foreachBatch(process), checkpoint)


def daily_votes_result(spark: SparkSession, root: str) -> DataFrame:
    """Per day: votes of on-time rows and the count of late rows, over all batches."""
    parts = spark.read.parquet(f"{root}/daily")
    return parts.groupBy("day").agg(
        F.sum("votes").cast("bigint").alias("votes"), F.sum("late_rows").cast("bigint").alias("late_rows")
    )
