"""Calendar keys in UTC, whatever the session time zone.

Months and hours are computed from whole epoch days and hours, so a job gives
the same keys on any cluster; a plain ``month(timestamp)`` would follow the
session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# English month names, lower case, January first.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]


def utc_date(epoch_ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value; null where no date can hold it."""
    return F.date_from_unix_date(F.floor(epoch_ms / MS_PER_DAY).try_cast("int"))


def utc_month(epoch_ms: Column) -> Column:
    """Calendar month 1-12 of epoch milliseconds in UTC, year ignored; null stays null."""
    return F.month(utc_date(epoch_ms))


def hour_index(epoch_ms: Column) -> Column:
    """Whole hours since the epoch, rounded down."""
    return F.floor(epoch_ms / MS_PER_HOUR)


def hour_start(epoch_ms: Column) -> Column:
    """The instant at the start of the UTC hour holding ``epoch_ms``."""
    return F.timestamp_millis(hour_index(epoch_ms) * MS_PER_HOUR)


def epoch_hour_of_day(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Whole hours since the epoch of a UTC calendar hour; null for an invalid date."""
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
    return F.unix_date(date).cast("long") * 24 + hour


def day_bucket(day: Column) -> Column:
    """Three-day bucket of a day of month: days 1-2 are bucket 0, days 30-31 bucket 10."""
    return F.floor(day / 3).cast("int")


def month_name(month: Column) -> Column:
    """Lower-case English name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)
