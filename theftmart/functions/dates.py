"""Convert between epoch seconds, UTC dates and the warehouse's ``yyyymmdd`` date keys."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_diff,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)

DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Initial range of the date dimension in a new warehouse.
CALENDAR_FIRST_DAY = date(2008, 1, 1)
CALENDAR_LAST_DAY = date(2021, 12, 31)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, returning null on overflow."""
    return date_from_unix_date(floor(seconds / DAY).try_cast("int"))


def epoch_micros(moment: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch microseconds."""
    return timestamp_diff("MICROSECOND", expr(_EPOCH), moment)


def epoch_seconds(moment: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch seconds, flooring fractional seconds."""
    micros = epoch_micros(moment)
    return call_function(
        "div", micros - pmod(micros, MICROS_PER_SECOND), lit(MICROS_PER_SECOND)
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``TIMESTAMP_NTZ``."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def date_key(date_col: Column) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key; return null outside the years 1 to 9999."""
    year = F.year(date_col)
    return when(
        year.between(1, 9999), year * 10_000 + F.month(date_col) * 100 + F.day(date_col)
    )


def calendar_day(
    key: Column, first: date = CALENDAR_FIRST_DAY, last: date = CALENDAR_LAST_DAY
) -> Column:
    """Convert a date key to a date; return null if it is invalid or outside ``[first, last]``."""
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    in_range = key.between(date_key(lit(first)), date_key(lit(last)))
    return when(in_range, midnight.cast("date"))
