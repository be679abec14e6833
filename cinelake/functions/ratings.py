"""Rating arithmetic: decades, exact rounded means and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decade(year: Column) -> Column:
    """The year minus its remainder on division by 10 (truncates toward zero).

    1999 gives 1990 and -15 gives -10, where a floor would give -20.
    """
    return year - year % 10


def rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded to 2 decimals, halves away from zero, exactly.

    Works on the integer sum and count, so no floating-point tie is lost:
    201 / 200 gives 1.01.  Null when ``count`` is 0.
    """
    # Exact integer arithmetic in decimals: floor((200 |t| + n) / (2 n)).
    numerator = F.abs(total.cast("decimal(35,0)")) * 200 + count
    denominator = count.cast("decimal(20,0)") * 2
    hundredths = ((numerator - numerator % denominator) / denominator).cast("double")
    return F.when(count > 0, F.signum(total) * hundredths / 100)


def exact_sum(values: Column) -> Column:
    """The sum of 64-bit integers as a decimal, which no number of rows can overflow."""
    return F.sum(values.cast("decimal(19,0)"))


def day_of(ts: Column) -> Column:
    """The calendar day of a zone-less timestamp."""
    return F.to_date(ts)


def month_of(ts: Column) -> Column:
    """The first day of the calendar month of a zone-less timestamp."""
    return F.trunc(F.to_date(ts), "month")


_EPOCH = "1970-01-01 00:00:00"


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 to a zone-less timestamp (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def event_time(ts: Column) -> Column:
    """A zone-less timestamp as an instant (its wall time read as UTC).

    Streaming watermarks need instants; this mapping is exact and order
    preserving whatever the session time zone, unlike a plain cast.
    """
    return F.timestamp_micros(ntz_micros(ts))
