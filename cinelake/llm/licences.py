"""Recognise licences by a digest of the whole text in canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and the
copyright lines above it.  The canonical form has none of these, so one hash join
with the known digests finds every copy, however large the list of licences.  A text
is looked up as a whole, and so is each of its lines, as a licence is often given by
a notice on a line of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.licence_texts import FULL_TEXT_DIGESTS, LICENCES
from cinelake.llm.storage import documents
from cinelake.operators.joins import broadcast_if_bounded

# Spellings that licence lists treat as the same word.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"),
    ("sublicence", "sublicense"),
    ("organisation", "organization"),
    ("authorised", "authorized"),
    ("favour", "favor"),
    ("acknowledgement", "acknowledgment"),
    ("noncommercial", "non commercial"),
    ("copyright owner", "copyright holder"),
    ("https", "http"),
]
RIGHTS_LINE = r"(?im)^[ \t*#/;-]*all rights reserved\W*?$"
# A copyright line has a year or a sign, or stands alone between empty lines.  Other lines that
# begin with the word are part of a sentence that was wrapped there.  Both forms are tried at the
# starts of lines only.
COPYRIGHT_LINE = (
    r"(?im)^[ \t\r\f*#/;-]*((copyright|\(c\)|©)[^\n]*[0-9]{4}[^\n]*|(copyright[ \t]*(\(c\)|©)|©)[^\n]*)$"
    r"|^(?<=\A|\n[ \t\r*#/;-]{0,9}\n)[ \t*#/;-]*copyright[^\n]*(?=\s*\z|\n[ \t\r*#/;-]*\n)"
)


def without_owner(text: Column) -> Column:
    """Drop the lines that name a licence's owner; a text of one line stays as it is."""
    dropped = F.regexp_replace(F.regexp_replace(text, RIGHTS_LINE, ""), COPYRIGHT_LINE, " ")
    return F.when(F.contains(text, F.lit("\n")), dropped).otherwise(text)


def canonical(text: Column) -> Column:
    """Lower-case words without punctuation or variant spellings."""
    words = F.lower(text)
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for variant, usual in EQUIVALENT_SPELLINGS:
        words = F.replace(words, F.lit(f" {variant}"), F.lit(f" {usual}"))
    return F.trim(words)


def known_digests(spark: SparkSession, licences: Sequence[tuple[str, str]], digests: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """``digest`` and ``licence`` of each known text, given as a text or by its digest."""
    texts = spark.createDataFrame(list(licences), "licence string, known string")
    given = spark.createDataFrame(list(digests), "licence string, digest string")
    every = texts.select("licence", F.sha2(canonical(without_owner(F.col("known"))), 256).alias("digest")).unionByName(given)
    return every.groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(
    docs: DataFrame,
    licences: Sequence[tuple[str, str]] = LICENCES,
    id_col: str = "doc_id",
    text_col: str = "text",
    digests: Sequence[tuple[str, str]] = FULL_TEXT_DIGESTS,
) -> DataFrame:
    """Each document's licence and notices.

    Returns one row per id: the id, ``licence`` (of the whole text, else null) and
    ``notices`` (licences that a line of the text names, sorted).

    Null, empty and wordless texts have no licence, and neither have texts of several
    lines that only name an owner.  Rows that share an id, also a
    null one, are taken together.
    """
    known = broadcast_if_bounded(known_digests(docs.sparkSession, licences, digests))
    pieces = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), without_owner(F.col(text_col)).alias("piece"))),
        F.coalesce(F.transform(F.split(text_col, "\n"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("piece"))), F.array()),
    )
    digests = docs.select(F.col(id_col), F.explode(pieces).alias("p")).select(id_col, "p.whole", F.sha2(canonical(F.col("p.piece")), 256).alias("digest"))
    found = digests.join(known, "digest", "left").where("whole or licence is not null")
    return found.groupBy(id_col).agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every document, by its whole text and its lines."""
    return find_licences(documents(spark, data_dir))
