"""Block-format rating text: a ``<movie_id>:`` header owns the lines after it.

Input is one row per text line with ``file_name``, ``line_no`` (1-based, the
order within the file), ``line_id`` and ``line``.  Row order in a DataFrame is
not defined, so the owner of each line is found from ``line_no`` alone and the
result is the same for any file split size.

Forward fill without a whole-file window
----------------------------------------
A window over a whole file would run each file in one task.  Instead the lines
are cut into chunks of ``chunk_lines`` consecutive line numbers:

1. an aggregate keeps the last header of each chunk, if it has one (a small table);
2. a window over those rows, per file, carries the last header on to the next chunks;
3. a window bounded to one chunk fills the headers inside it, and the carried
   header covers the lines before the chunk's first header.

The small table is made from the headers and the line numbers alone.
The lines are shuffled and sorted once, by (file, chunk), and no task sorts more than one
chunk per key.  Keys never cross files: lines before a file's first header have
no block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.text import ascii_id, iso_day, shard_of, strip_white_space

# Lines per chunk: small enough that even one file spreads over many tasks,
# large enough that the per-chunk tables stay a tiny fraction of the lines.
DEFAULT_CHUNK_LINES = 1 << 12

BLANK, HEADER, DETAIL = "blank", "header", "detail"
RATING, REJECT = "rating", "reject"

# Reasons a non-blank line gives no rating, in the order they are tested.
REJECT_REASONS = (
    "bad_header",
    "no_header",
    "bad_block",
    "field_count",
    "bad_user",
    "bad_rating",
    "bad_date",
)


def line_kind(text: Column) -> Column:
    """'blank', 'header' (ends with ':') or 'detail', for stripped text."""
    return (
        F.when(text == "", F.lit(BLANK))
        .when(text.endswith(":"), F.lit(HEADER))
        .otherwise(F.lit(DETAIL))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (the stripped line) and ``kind`` to raw lines."""
    return lines.withColumn("text", strip_white_space(F.col("line"))).withColumn(
        "kind", line_kind(F.col("text"))
    )


def with_block_keys(classified: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Add ``block_key``, ``block_start`` and ``block_id`` (the owning header's key, line_no and numeric key).

    ``classified`` needs ``file_name``, ``line_no``, ``text`` and ``kind``.  A
    header owns itself; its key is its text with every ':' removed, unchecked.
    ``block_id`` is null for a key that is no id.
    """
    key = F.replace(F.col("text"), F.lit(":"), F.lit(""))
    # The key is checked here, once for each header and not for each line.
    header = F.when(F.col("kind") == HEADER, F.struct(F.col("line_no").alias("start"), key.alias("key"), ascii_id(key).alias("id")))
    keyed = classified.withColumn("chunk", F.floor((F.col("line_no") - 1) / F.lit(chunk_lines))).withColumn(
        "header", header
    )

    # max() over structs compares line_no first.  Spark sorts the rows for it, so it gets headers only.
    headers = keyed.where(F.col("header").isNotNull()).groupBy("file_name", "chunk").agg(F.max("header").alias("last_header"))
    chunks = keyed.select("file_name", "chunk").distinct().join(headers, ["file_name", "chunk"], "left")
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("file_name", "chunk", F.last("last_header", ignorenulls=True).over(earlier).alias("carried"))

    within = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    owner = F.coalesce(F.last("header", ignorenulls=True).over(within), F.col("carried"))
    # A hash join leaves the lines to be sorted once, for the window.
    return (
        keyed.join(carried.hint("shuffle_hash"), ["file_name", "chunk"], "left")
        .withColumn("owner", owner)
        .select(
            *[c for c in classified.columns],
            F.col("owner.key").alias("block_key"),
            F.col("owner.start").alias("block_start"),
            F.col("owner.id").alias("block_id"),
        )
    )


def label_rating_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Label every raw line with its outcome and, for ratings, typed values.

    Columns added: ``shard``, ``text``, ``kind``, ``block_key``,
    ``block_start``, ``outcome`` ('blank', 'header', 'rating' or 'reject'),
    ``reason`` (rejects only), ``movie_id``, ``user_id``, ``rating``, ``date``.
    A header is accepted when its key is ASCII digits fitting 64 bits; a
    detail line gives a rating when its block's key is valid and it splits on
    ',' into a user id, a rating (both ASCII digits) and a yyyy-MM-dd date.
    """
    # A detail line's own fields do not depend on its block, so they are
    # typed before the shuffle.  Filters on the outcome stop at the window
    # below, so these values are computed once per line, never again inside
    # a pushed-down filter.
    classified = classify_lines(lines)
    fields = F.split(F.col("text"), ",", -1)
    detailed = (
        classified.withColumn("_n_fields", F.size(fields))
        .withColumn("_user", ascii_id(F.get(fields, 0)))
        .withColumn("_rating", ascii_id(F.get(fields, 1)))
        .withColumn("_date", iso_day(F.get(fields, 2)))
    )
    keyed = with_block_keys(detailed, chunk_lines)
    kind = F.col("kind")
    detail = kind == DETAIL
    reason = (
        F.when((kind == HEADER) & F.col("block_id").isNull(), F.lit("bad_header"))
        .when(detail & F.col("block_key").isNull(), F.lit("no_header"))
        .when(detail & F.col("block_id").isNull(), F.lit("bad_block"))
        .when(detail & (F.col("_n_fields") != 3), F.lit("field_count"))
        .when(detail & F.col("_user").isNull(), F.lit("bad_user"))
        .when(detail & F.col("_rating").isNull(), F.lit("bad_rating"))
        .when(detail & F.col("_date").isNull(), F.lit("bad_date"))
    )
    outcome = (
        F.when(kind == BLANK, F.lit(BLANK))
        .when(F.col("reason").isNotNull(), F.lit(REJECT))
        .when(kind == HEADER, F.lit(HEADER))
        .otherwise(F.lit(RATING))
    )
    labelled = keyed.withColumn("reason", reason).withColumn("outcome", outcome)
    is_rating = F.col("outcome") == RATING
    return labelled.select(
        *[c for c in keyed.columns if not c.startswith("_") and c != "block_id"],
        "reason",
        "outcome",
        shard_of(F.col("file_name")).alias("shard"),
        F.when(is_rating, F.col("block_id")).alias("movie_id"),
        F.when(is_rating, F.col("_user")).alias("user_id"),
        F.when(is_rating, F.col("_rating")).alias("rating"),
        F.when(is_rating, F.col("_date")).alias("date"),
    )


RATING_COLUMNS = ("line_id", "movie_id", "user_id", "rating", "date", "shard")
REJECT_COLUMNS = ("line_id", "file_name", "line_no", "line", "reason")


def ratings_of(labelled: DataFrame) -> DataFrame:
    """The typed rating rows of labelled lines."""
    return labelled.where(F.col("outcome") == RATING).select(*RATING_COLUMNS)


def rejects_of(labelled: DataFrame) -> DataFrame:
    """The quarantined lines of labelled lines, with the first failing reason."""
    return labelled.where(F.col("outcome") == REJECT).select(*REJECT_COLUMNS)


def parse_rating_blocks(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One typed row per valid detail line: line_id, movie_id, user_id, rating, date, shard."""
    return ratings_of(label_rating_lines(lines, chunk_lines))
