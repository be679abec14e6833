"""Rating files loaded by delivery: a file delivered again replaces its own rows only.

Every delivery appends its parsed lines to one lake table, in a partition of its own.  A
small second table, the manifest, says for each file which delivery counts.  Rows that
it doesn't name are invisible, so a delivery takes effect when the manifest is switched
to its new version: ratings and rejects of all its files at once.  A load that stops
before that changes nothing, and running it again gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.joins import join_dimension
from cinelake.sinks.versions import switch_tables
from cinelake.sources import blocks
from cinelake.workspace import session_settings

LINES_TABLE = "delivered_lines"
MANIFEST_TABLE = "file_versions"


def load_delivery(spark: SparkSession, lines: DataFrame, database: str, lake_root: str) -> str:
    """Load rating files, replacing what earlier deliveries of the same files hold.

    ``lines`` has the columns of raw rating lines, with all lines of each delivered file.
    Files that aren't in it stay as they are.  The tables belong to ``database``, and the
    manifest's versions lie under ``lake_root``.  Deliveries must be loaded one at a time.
    Returns the delivery's id.
    """
    delivery = uuid.uuid4().hex
    manifest, stored = f"{database}.{MANIFEST_TABLE}", f"{database}.{LINES_TABLE}"
    # A file without ratings or rejects is delivered too, so the files come from the raw lines.
    versions = lines.select("file_name").distinct().withColumn("delivery", F.lit(delivery))
    if spark.catalog.tableExists(manifest):
        kept = spark.table(manifest).join(versions, "file_name", "left_anti")
        versions = versions.unionByName(kept)

    labelled = blocks.label_rating_lines(lines).where(F.col("outcome").isin(blocks.RATING, blocks.REJECT))
    columns = [*blocks.RATING_COLUMNS, "file_name", "line_no", "line", "reason"]
    rows = labelled.select(*columns, F.lit(delivery).alias("delivery"), "outcome")
    # Both outcomes' files stay open at once, so the lines needn't be sorted by outcome.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        rows.write.mode("append").format("parquet").partitionBy("delivery", "outcome").saveAsTable(stored)

    path = f"{lake_root.rstrip('/')}/{MANIFEST_TABLE}-{delivery}"
    versions.write.mode("errorifexists").parquet(path)
    switch_tables(spark, {manifest: path})
    return delivery


def _current(spark: SparkSession, database: str, outcome: str) -> DataFrame:
    """Lines of one outcome from the delivery that counts for their file."""
    rows = spark.table(f"{database}.{LINES_TABLE}").where(F.col("outcome") == outcome)
    return join_dimension(rows, spark.table(f"{database}.{MANIFEST_TABLE}"), ["delivery", "file_name"])


def delivered_ratings(spark: SparkSession, database: str) -> DataFrame:
    """The ratings of every file's last delivery."""
    return _current(spark, database, blocks.RATING).select("line_id", "file_name", "movie_id", "user_id", "rating", "date", "shard")


def delivered_rejects(spark: SparkSession, database: str) -> DataFrame:
    """The quarantined lines of every file's last delivery."""
    return _current(spark, database, blocks.REJECT).select(*blocks.REJECT_COLUMNS)
