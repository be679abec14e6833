"""Ingest: raw rating text and Latin-1 titles to lake datasets and tables.

The parsed lines are staged once as Parquet, partitioned by outcome (typed
ratings beside quarantined rejects) and shard.  Staging cuts the lineage: every later
output (CSV shards, lake datasets, shard tables) reads its own part of the stage instead
of parsing again, and a lost executor costs only the tasks of the current step.
Every output is written in overwrite mode and every table definition is
replaced, so a run stopped part-way and started again with the same locations
ends with the same tables and counts as one clean run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.summary import summarize_via_movie_totals
from cinelake.plans.parsing import DECODED_TITLES_SQL, LABELLED_LINES_SQL
from cinelake.plans.summaries import ROUNDED_MEAN_SQL
from cinelake.sinks import files, tables
from cinelake.sinks.handover import hand_over
from cinelake.sources import blocks, csv, lake, titles
from cinelake.workspace import Run, new_run

SHARDS = (1, 2, 3, 4)
RATING_DATASET = "ratings_{shard}"
TITLES_DATASET = "titles"
SHARD_TABLE = "optimized_ratings_{shard}"
LAKE_PREFIX = "ratings_lake"


def stage_rating_lines(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse once and store ratings and rejects under ``path``; return both, re-read.

    Fails on a rating from a file of no known shard, which no output would hold.
    """
    labelled = blocks.label_rating_lines(lines).where(F.col("outcome").isin(blocks.RATING, blocks.REJECT))
    lost = (F.col("outcome") == blocks.RATING) & ~F.coalesce(F.col("shard").isin(*SHARDS), F.lit(False))
    unknown = F.raise_error(F.concat(F.lit("No known shard: "), F.coalesce("file_name", F.lit("file without a name"))))
    labelled = labelled.withColumn("shard", F.when(lost, unknown.cast("int")).otherwise(F.col("shard")))
    kept = labelled.select(*blocks.RATING_COLUMNS, "file_name", "line_no", "line", "reason", "outcome")
    kept.write.mode("overwrite").partitionBy("outcome", "shard").parquet(path)
    staged = spark.read.schema(kept.schema).parquet(path)
    ratings = staged.where(F.col("outcome") == blocks.RATING).select(*blocks.RATING_COLUMNS)
    rejects = staged.where(F.col("outcome") == blocks.REJECT).select(*blocks.REJECT_COLUMNS)
    return ratings, rejects


def _layout_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def convert_blocks_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each shard's parsed ratings as headerless CSV; return the written lines."""
    run = new_run(spark, "csv")
    ratings, _ = stage_rating_lines(spark, lake.rating_lines(spark, data_dir), run.child("stage"))
    paths = {k: run.child(f"csv/ratings_{k}.csv") for k in SHARDS}
    files.write_shard_csv(ratings, paths)
    return shard_csv_lines(spark, paths)


def shard_csv_lines(spark: SparkSession, paths: dict[int, str]) -> DataFrame:
    """The lines of written shard CSV outputs, with their shard."""
    parts = [spark.read.text(p).select(F.lit(k).cast("int").alias("shard"), F.col("value").alias("csv_line"))
             for k, p in sorted(paths.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def convert_csv_to_parquet(spark: SparkSession, paths: list[str], out_root: str) -> DataFrame:
    """Convert each headerless CSV file to a Parquet dataset named by its base name.

    A base name containing 'titles' gets the title rules; any other file is
    read strictly as ratings.  Returns dataset and rows written.
    """
    outputs = {}
    for path in paths:
        name = csv.dataset_name(path)
        target = f"{out_root.rstrip('/')}/{name}"
        files.write_parquet(csv.read_by_name(spark, path), target)
        outputs[name] = target
    return files.read_back_counts(spark, outputs, label="dataset")


def lake_datasets(ratings: DataFrame, decoded_titles: DataFrame) -> dict[str, DataFrame]:
    """The five lake datasets: one per rating shard, and the titles."""
    out = {
        RATING_DATASET.format(shard=k): ratings.where(F.col("shard") == k).select(*files.RATING_FIELDS)
        for k in SHARDS
    }
    out[TITLES_DATASET] = decoded_titles.select("movie_id", "year_of_release", "title")
    return out


def _publish(
    spark: SparkSession, data_dir: str, run: Run, root: str | None = None, prefix: str = LAKE_PREFIX
) -> dict[str, str]:
    ratings, _ = stage_rating_lines(spark, lake.rating_lines(spark, data_dir), run.child("stage"))
    decoded = titles.decode_title_lines(lake.title_lines(spark, data_dir))
    return files.publish_datasets(lake_datasets(ratings, decoded), root or run.child("lake"), prefix)


def publish_datasets(
    spark: SparkSession, data_dir: str, root: str | None = None, prefix: str = LAKE_PREFIX
) -> DataFrame:
    """Write the rating shards and titles under ``<root>/<prefix>``; count them back.

    A second run with the same ``root`` replaces the datasets.  Without one, they go
    to a new run folder.
    """
    run = new_run(spark, "publish")
    return files.read_back_counts(spark, _publish(spark, data_dir, run, root, prefix))


def external_table_report(spark: SparkSession, names: list[str]) -> DataFrame:
    """Per table: its name, its row count read by name and its columns in file order."""
    rows = [(n.split(".", 1)[1], spark.table(n).count(), ",".join(spark.table(n).columns)) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns string")


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake datasets, then expose each as table external_<name>."""
    run = new_run(spark, "external")
    names = tables.register_external_tables(spark, _publish(spark, data_dir, run), run.database)
    return external_table_report(spark, names)


def _write_shard_tables(spark: SparkSession, sources: dict[int, DataFrame], database: str) -> list[str]:
    """Write the shard tables as concurrent Spark jobs; they share no data."""
    names = {k: f"{database}.{SHARD_TABLE.format(shard=k)}" for k in sources}
    partitions = _layout_partitions(spark)
    with ThreadPoolExecutor(max_workers=len(sources)) as pool:
        done = [pool.submit(tables.write_day_partitioned, df, names[k], partitions) for k, df in sources.items()]
        for d in done:
            d.result()
    return [names[k] for k in sorted(names)]


def build_tables_from(spark: SparkSession, ratings: DataFrame, database: str) -> list[str]:
    """Replace ``optimized_ratings_K`` for each shard, day-partitioned and sorted."""
    sources = {k: ratings.where(F.col("shard") == k).select(*files.RATING_FIELDS) for k in SHARDS}
    return _write_shard_tables(spark, sources, database)


def shard_table_report(spark: SparkSession, names: list[str]) -> DataFrame:
    """Per shard and day partition: rows and the movie id range."""
    parts = []
    for k, name in zip(SHARDS, names):
        parts.append(
            spark.table(name).groupBy("day").agg(
                F.count(F.lit(1)).alias("rows"), F.min("movie_id").alias("min_movie_id"),
                F.max("movie_id").alias("max_movie_id"),
            ).select(F.lit(k).cast("int").alias("shard"), "day", "rows", "min_movie_id", "max_movie_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_shard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four day-partitioned shard tables; report each partition."""
    run = new_run(spark, "shards")
    ratings, _ = stage_rating_lines(spark, lake.rating_lines(spark, data_dir), run.child("stage"))
    return shard_table_report(spark, build_tables_from(spark, ratings, run.database))


def votes_in_day_range(spark: SparkSession, names: list[str], first: str, last: str) -> DataFrame:
    """Votes and mean rating per movie over the shard tables, for days first..last.

    The filter is on the partition column, so only the partitions in the
    range are listed and read.
    """
    parts = [
        spark.table(n).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        for n in names
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("votes"), F.avg("rating").alias("avg_rating"))


def partition_range_votes(
    spark: SparkSession, data_dir: str, first: str = "2004-01-01", last: str = "2004-03-31"
) -> DataFrame:
    """Build the shard tables, then count votes per movie in a day range by pruning."""
    run = new_run(spark, "range")
    ratings, _ = stage_rating_lines(spark, lake.rating_lines(spark, data_dir), run.child("stage"))
    return votes_in_day_range(spark, build_tables_from(spark, ratings, run.database), first, last)


def ingest_to(spark: SparkSession, data_dir: str, lake_root: str, database: str) -> list[str]:
    """One ingest run into ``lake_root`` and ``database``; returns the shard tables.

    Steps: parse with file-scoped keys and stage ratings beside rejects; keep
    the rejects as table ``rating_rejects``; decode the titles; publish the
    five lake datasets; register them as external tables; write the
    day-partitioned shard tables from the published rating datasets.
    """
    ratings, rejects = stage_rating_lines(spark, lake.rating_lines(spark, data_dir), f"{lake_root}/_stage")
    tables.overwrite_table(rejects, f"{database}.rating_rejects")
    decoded = titles.decode_title_lines(lake.title_lines(spark, data_dir))
    paths = files.publish_datasets(lake_datasets(ratings, decoded), lake_root, LAKE_PREFIX)
    tables.register_external_tables(spark, paths, database)
    published = {k: spark.table(f"{database}.external_{RATING_DATASET.format(shard=k)}") for k in SHARDS}
    return _write_shard_tables(spark, published, database)


def ingest_raw_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text and titles to lake datasets, external tables and shard tables in one run."""
    run = new_run(spark, "ingest")
    names = ingest_to(spark, data_dir, run.child("lake"), run.database)
    parts = [spark.table(n).select(*files.RATING_FIELDS, F.lit(k).cast("int").alias("shard"))
             for k, n in zip(SHARDS, names)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def title_summary_direct_to(
    spark: SparkSession, ratings_pattern: str, clean: DataFrame, target: str | None, fmt: str = "parquet", **options: str
) -> None:
    """Summarize all rating files matching one path pattern into a new table.

    ``target``, ``fmt`` and ``options`` are those of :func:`cinelake.sinks.tables.create_table_once`.
    """
    ratings = spark.read.parquet(ratings_pattern).select("movie_id", "rating")
    tables.create_table_once(summarize_via_movie_totals(ratings, clean), target, fmt, **options)


def title_summary_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title summary straight from lake ratings, written to a table that must not exist."""
    run = new_run(spark, "direct")
    clean = titles.clean_titles(titles.decode_title_lines(lake.title_lines(spark, data_dir)))
    target = run.table("title_summary_direct")
    title_summary_direct_to(spark, f"{data_dir.rstrip('/')}/{lake.LAKE_RATINGS}*.parquet", clean, target)
    return spark.table(target)


def export_summary_to_warehouse(spark: SparkSession, data_dir: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write the title summary through any connector to a new table, and read it back.

    ``options`` name the target and reach the connector unchanged; without any, the
    rows go to a new folder.  An existing target makes the job fail and stays as it is.
    See :func:`cinelake.sinks.handover.hand_over` for how values are checked.
    """
    options = options or {"path": new_run(spark, "export").child("title_summary")}
    clean = titles.clean_titles(titles.decode_title_lines(lake.title_lines(spark, data_dir)))
    rows = summarize_via_movie_totals(lake.lake_ratings(spark, data_dir).select("movie_id", "rating"), clean)
    return hand_over(rows, fmt, options, new_run(spark, "handover").path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PARSED = f"WITH {LABELLED_LINES_SQL},\n{DECODED_TITLES_SQL}"

SHARD_CSV_LINES_SQL = f"""{_PARSED}
SELECT shard, concat_ws(',', movie_id, user_id, rating, strftime(date, '%Y-%m-%d')) AS csv_line FROM parsed"""

PUBLISHED_COUNTS_SQL = f"""{_PARSED}
SELECT 'ratings_' || shard AS name, count(*) AS rows FROM parsed GROUP BY shard
UNION ALL SELECT 'titles', count(*) FROM decoded_titles"""

EXTERNAL_TABLES_SQL = f"""{_PARSED}
SELECT 'external_ratings_' || shard AS table_name, count(*) AS rows, 'movie_id,user_id,rating,date' AS columns
FROM parsed GROUP BY shard
UNION ALL SELECT 'external_titles', count(*), 'movie_id,year_of_release,title' FROM decoded_titles"""

SHARD_TABLE_PARTITIONS_SQL = f"""{_PARSED}
SELECT shard, CAST(date AS DATE) AS day, count(*) AS rows, min(movie_id) AS min_movie_id, max(movie_id) AS max_movie_id
FROM parsed GROUP BY 1, 2"""

PARTITION_RANGE_VOTES_SQL = f"""{_PARSED}
SELECT movie_id, count(*) AS votes, avg(rating) AS avg_rating FROM parsed
WHERE CAST(date AS DATE) BETWEEN DATE '2004-01-01' AND DATE '2004-03-31' GROUP BY movie_id"""

INGESTED_RATINGS_SQL = f"""{_PARSED}
SELECT movie_id, user_id, rating, date, shard FROM parsed"""

TITLE_SUMMARY_DIRECT_SQL = f"""WITH {DECODED_TITLES_SQL}
SELECT t.title, t.year_of_release, t.year_of_release - t.year_of_release % 10 AS decade,
       {ROUNDED_MEAN_SQL.format(r="l.rating")} AS avg_rating, count(l.rating) AS votes_number
FROM lake_ratings l JOIN clean_titles t ON l.movie_id = t.movie_id GROUP BY t.title, t.year_of_release"""
