"""The headerless ISO-8859-1 title catalogue: ``<movie_id>,<year>,<title>``.

Spark's CSV reader would cut ``Red, Green, Blue`` at its first comma, so each
line is decoded from its bytes and split on the first two commas only; the rest
of the line, commas included, is the title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import ascii_id

# A plain decimal number: optional sign, digits, optional fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _drop_trailing_cr(text: Column) -> Column:
    return F.regexp_replace(text, "\r\\z", "")


def year_value(year_text: Column) -> Column:
    """The year as a double, keeping any fraction; null for NULL, NaN, empty or junk."""
    return F.when(year_text.rlike(_DECIMAL), year_text.try_cast("double"))


def unquote_title(title: Column) -> Column:
    """Drop one pair of surrounding double quotes and undouble inner quotes.

    An empty title becomes null; other text, such as 'NA', stays as it is.
    """
    quoted = (F.length(title) >= 2) & title.startswith('"') & title.endswith('"')
    inner = F.replace(title.substr(F.lit(2), F.length(title) - 2), F.lit('""'), F.lit('"'))
    unquoted = F.when(quoted, inner).otherwise(title)
    return F.when(unquoted != "", unquoted)


def decode_title_text(text_lines: DataFrame, text: str = "text") -> DataFrame:
    """Split decoded title text into movie_id, year_of_release and title.

    Lines with fewer than two commas, or whose id is not ASCII digits fitting
    64 bits, give no row.  All other columns of ``text_lines`` are kept.
    """
    parts = F.split(_drop_trailing_cr(F.col(text)), ",", 3)
    staged = (
        text_lines.withColumn("_parts", parts)
        .withColumn("movie_id", ascii_id(F.get(F.col("_parts"), 0)))
        .withColumn("year_of_release", year_value(F.get(F.col("_parts"), 1)))
        .withColumn("title_tmp", F.get(F.col("_parts"), 2))
        .where((F.size("_parts") == 3) & F.col("movie_id").isNotNull())
    )
    return staged.withColumn("title", unquote_title(F.col("title_tmp"))).drop("_parts", "title_tmp")


def decode_title_lines(title_lines: DataFrame) -> DataFrame:
    """Typed title rows from raw Latin-1 lines: line_no, movie_id, year_of_release, title."""
    decoded = title_lines.select("line_no", F.decode(F.col("raw"), "ISO-8859-1").alias("text"))
    return decode_title_text(decoded).select("line_no", "movie_id", "year_of_release", "title")


def clean_titles(decoded: DataFrame) -> DataFrame:
    """Titles with a known year, the year truncated toward zero to a bigint.

    A year beyond 64 bits is no known year.
    """
    years = decoded.withColumn("year_of_release", F.col("year_of_release").try_cast("bigint"))
    return years.where(F.col("year_of_release").isNotNull())
