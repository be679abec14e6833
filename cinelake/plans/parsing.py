"""Jobs that parse raw rating text and decode the title catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources import blocks, lake, titles


def parse_rating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed rating row per valid detail line, led by its block's movie id."""
    return blocks.parse_rating_blocks(lake.rating_lines(spark, data_dir))


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line that is neither a valid header nor a rating, with why."""
    return blocks.rejects_of(blocks.label_rating_lines(lake.rating_lines(spark, data_dir)))


def classify_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line labelled 'header', 'detail' or 'blank'."""
    return blocks.classify_lines(lake.rating_lines(spark, data_dir)).select("line_id", "kind")


def line_block_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with the key of the nearest header at or before it in its file."""
    keyed = blocks.with_block_keys(blocks.classify_lines(lake.rating_lines(spark, data_dir)))
    return keyed.select("line_id", "block_key")


def decode_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed title rows decoded from the Latin-1 catalogue."""
    return titles.decode_title_lines(lake.title_lines(spark, data_dir))


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded titles with a known year, the year as a whole number."""
    return titles.clean_titles(titles.decode_title_lines(lake.title_lines(spark, data_dir)))


def file_parse_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw rating file, line counts by outcome, empty blocks and movies."""
    labelled = blocks.label_rating_lines(lake.rating_lines(spark, data_dir))
    outcome = F.col("outcome")
    is_rating = outcome == blocks.RATING
    return labelled.groupBy("file_name").agg(
        F.first("shard").alias("shard"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(outcome == blocks.BLANK).alias("blank_lines"),
        F.count_if(outcome == blocks.HEADER).alias("header_lines"),
        F.count_if(is_rating).alias("rating_rows"),
        F.count_if(outcome == blocks.REJECT).alias("reject_rows"),
        (
            F.count_if(outcome == blocks.HEADER)
            - F.count_distinct(F.when(is_rating, F.col("block_start")))
        ).alias("empty_blocks"),
        F.count_distinct(F.when(is_rating, F.col("movie_id"))).alias("movies"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Whole-file windows: the brute-force statement of
# the rules the distributed parser implements.

WHITE_SPACE_RE2 = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

LABELLED_LINES_SQL = rf"""
stripped AS (
  SELECT line_id, file_name, line_no, line,
         regexp_replace(line, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g') AS text,
         CAST(regexp_extract(file_name, '([0-9])\.txt$', 1) AS INTEGER) AS shard
  FROM rating_lines
),
kinds AS (
  SELECT *, CASE WHEN text = '' THEN 'blank' WHEN text LIKE '%:' THEN 'header' ELSE 'detail' END AS kind
  FROM stripped
),
keyed AS (
  SELECT *,
    last_value(CASE WHEN kind = 'header' THEN replace(text, ':', '') END IGNORE NULLS)
      OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_key,
    last_value(CASE WHEN kind = 'header' THEN line_no END IGNORE NULLS)
      OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_start,
    string_split(text, ',') AS f
  FROM kinds
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(block_key, '[0-9]+') THEN TRY_CAST(block_key AS BIGINT) END AS key_id,
    CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_v,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS rating_v,
    CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(TRY_CAST(f[3] AS DATE) AS TIMESTAMP) END AS date_v
  FROM keyed
),
labelled AS (
  SELECT *,
    CASE
      WHEN kind = 'header' AND key_id IS NULL THEN 'bad_header'
      WHEN kind = 'detail' AND block_key IS NULL THEN 'no_header'
      WHEN kind = 'detail' AND key_id IS NULL THEN 'bad_block'
      WHEN kind = 'detail' AND len(f) <> 3 THEN 'field_count'
      WHEN kind = 'detail' AND user_v IS NULL THEN 'bad_user'
      WHEN kind = 'detail' AND rating_v IS NULL THEN 'bad_rating'
      WHEN kind = 'detail' AND date_v IS NULL THEN 'bad_date'
    END AS reason
  FROM typed
),
outcomes AS (
  SELECT *,
    CASE WHEN kind = 'blank' THEN 'blank' WHEN reason IS NOT NULL THEN 'reject'
         WHEN kind = 'header' THEN 'header' ELSE 'rating' END AS outcome
  FROM labelled
),
parsed AS (
  SELECT line_id, key_id AS movie_id, user_v AS user_id, rating_v AS rating, date_v AS date, shard
  FROM outcomes WHERE outcome = 'rating'
)"""

# Latin-1 maps byte b to code point b, so each byte (read from the hex form)
# becomes chr(b).
DECODED_TITLES_SQL = r"""
title_text AS (
  SELECT line_no, raw, regexp_replace(array_to_string(list_transform(range(octet_length(raw)),
           lambda i: chr(CAST(('0x' || substr(hex(raw), 2 * i + 1, 2)) AS INTEGER))), ''), '\r$', '') AS text
  FROM title_lines
),
title_split AS (
  SELECT line_no, raw, text, strpos(text, ',') AS p1,
         strpos(substr(text, strpos(text, ',') + 1), ',') AS p2
  FROM title_text
),
title_fields AS (
  SELECT line_no, raw, substr(text, 1, p1 - 1) AS id_text,
         substr(text, p1 + 1, p2 - 1) AS year_text,
         substr(text, p1 + p2 + 1) AS title_text
  FROM title_split WHERE p1 > 0 AND p2 > 0
),
decoded_titles AS (
  SELECT line_no, raw,
    CAST(id_text AS BIGINT) AS movie_id,
    CASE WHEN regexp_full_match(year_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(year_text AS DOUBLE) END AS year_of_release,
    NULLIF(CASE WHEN length(title_text) >= 2 AND starts_with(title_text, '"') AND ends_with(title_text, '"')
                THEN replace(substr(title_text, 2, length(title_text) - 2), '""', '"')
                ELSE title_text END, '') AS title
  FROM title_fields
  WHERE regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
),
clean_titles AS (
  SELECT line_no, movie_id, CAST(trunc(year_of_release) AS BIGINT) AS year_of_release, title
  FROM decoded_titles WHERE year_of_release IS NOT NULL
)"""

DECODED_TITLE_ROWS_SQL = f"""WITH {DECODED_TITLES_SQL}
SELECT line_no, movie_id, year_of_release, title FROM decoded_titles"""

CLEAN_TITLE_ROWS_SQL = f"WITH {DECODED_TITLES_SQL}\nSELECT * FROM clean_titles"

PARSED_RATINGS_SQL = f"WITH {LABELLED_LINES_SQL}\nSELECT * FROM parsed"

RATING_REJECTS_SQL = f"""WITH {LABELLED_LINES_SQL}
SELECT line_id, file_name, line_no, line, reason FROM outcomes WHERE outcome = 'reject'"""

LINE_KINDS_SQL = f"WITH {LABELLED_LINES_SQL}\nSELECT line_id, kind FROM kinds"

LINE_BLOCK_KEYS_SQL = f"WITH {LABELLED_LINES_SQL}\nSELECT line_id, block_key FROM keyed"

FILE_PARSE_STATS_SQL = f"""WITH {LABELLED_LINES_SQL}
SELECT file_name, any_value(shard) AS shard, count(*) AS lines,
  count(*) FILTER (WHERE outcome = 'blank') AS blank_lines,
  count(*) FILTER (WHERE outcome = 'header') AS header_lines,
  count(*) FILTER (WHERE outcome = 'rating') AS rating_rows,
  count(*) FILTER (WHERE outcome = 'reject') AS reject_rows,
  count(*) FILTER (WHERE outcome = 'header')
    - count(DISTINCT block_start) FILTER (WHERE outcome = 'rating') AS empty_blocks,
  count(DISTINCT key_id) FILTER (WHERE outcome = 'rating') AS movies
FROM outcomes GROUP BY file_name"""
