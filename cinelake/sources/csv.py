"""Headerless CSV inputs: strict typed rating files and the Latin-1 title file."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text import ascii_id, iso_day
from cinelake.sources.titles import decode_title_text

RATING_CSV_SCHEMA = "movie_id string, user_id string, rating string, date string"


def read_rating_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``movie_id,user_id,rating,date`` rows; fail the job on any bad row.

    The three integers must be ASCII digits fitting 64 bits, none empty, and
    the date a real yyyy-MM-dd day.  Checks run on the executors with
    ``raise_error``, so a bad row stops the job rather than turning to null.
    """
    raw = spark.read.schema(RATING_CSV_SCHEMA).option("mode", "FAILFAST").csv(path)
    typed = raw.select(
        ascii_id(F.col("movie_id")).alias("movie_id"),
        ascii_id(F.col("user_id")).alias("user_id"),
        ascii_id(F.col("rating")).alias("rating"),
        iso_day(F.col("date")).alias("date"),
        F.concat_ws(",", "movie_id", "user_id", "rating", "date").alias("_row"),
    )
    ok = (
        F.col("movie_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("date").isNotNull()
    )
    checked = typed.withColumn(
        "_ok", F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit(f"bad rating row in {path}: "), F.col("_row"))))
    )
    return checked.where(F.col("_ok")).select("movie_id", "user_id", "rating", "date")


def read_title_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ISO-8859-1 title file line by line, with the title rules.

    The text reader keeps each line's bytes; they are decoded as Latin-1
    here.  Lines split on '\\n' only, so a CR inside a line stays.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    decoded = lines.select(F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("text"))
    return decode_title_text(decoded).select("movie_id", "year_of_release", "title")


def dataset_name(path: str) -> str:
    """The base name of a file or folder without its extension."""
    base = posixpath.basename(path.rstrip("/"))
    return base.rsplit(".", 1)[0] if "." in base else base


def read_by_name(spark: SparkSession, path: str) -> DataFrame:
    """Title rules when the base name contains 'titles', strict rating rules otherwise."""
    if "titles" in posixpath.basename(path.rstrip("/")):
        return read_title_csv(spark, path)
    return read_rating_csv(spark, path)
