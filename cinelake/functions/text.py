"""Text expressions: Unicode white space, ASCII ids and strict dates.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  The hot per-line checks avoid regular expressions: they
use character-set trims and translations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: the ASCII controls tab to carriage return, U+0085, and
# the separator categories Zs, Zl, Zp (space, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000).
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
# The same 25 characters, listed, in code point order.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_DIGITS = "0123456789"



def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def collapse_white_space(c: Column) -> Column:
    """Strip the ends and turn each inner run of white space into one space."""
    return F.regexp_replace(strip_white_space(c), rf"{WHITE_SPACE_CLASS}+", " ")


def _only_digits(c: Column) -> Column:
    return F.translate(c, _DIGITS, "") == ""


def ascii_id(c: Column) -> Column:
    """The text as a bigint when it is ASCII digits fitting 64 bits, else null.

    The digit test is a character translation rather than a regex; the cast
    rejects values that overflow, and leading zeros may make a text of any length.
    """
    return F.when((F.length(c) >= 1) & _only_digits(c), c.try_cast("bigint"))


def iso_day(c: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, as midnight without a zone."""
    shape = (F.length(c) == 10) & (F.translate(c, _DIGITS, "") == "--") & (F.substring(c, 5, 1) == "-") & (
        F.substring(c, 8, 1) == "-"
    )
    return F.when(shape, c.try_cast("date").cast("timestamp_ntz"))


def shard_of(file_name: Column) -> Column:
    """The shard digit just before ``.txt`` in a rating file name."""
    return F.regexp_extract(file_name, r"([0-9])\.txt$", 1).try_cast("int")
