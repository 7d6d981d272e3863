"""Date and time expressions for local wall-clock timestamps.

Meters record local time without a time zone. These helpers use ``timestamp_ntz`` and avoid Spark
functions that convert through the session time zone, so daylight saving never affects results.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    call_function,
    coalesce,
    concat,
    expr,
    floor,
    get,
    hour,
    lit,
    substring,
    when,
    year,
)

from cablake.functions.columns import ColumnOrName, as_column, array_literal

# Inclusive pickup hour range of each daytime bin, in display order. All other hours are night.
DAYTIME_HOURS = {"morning": (5, 11), "afternoon": (12, 17), "evening": (18, 22)}
NIGHT = "night"
TIME_BINS = (*DAYTIME_HOURS, NIGHT)

SECONDS_PER_DAY = 86_400
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input."""
    return _parse_timestamp_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def parse_loose_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp more leniently than `parse_timestamp`.

    Also accepts surrounding spaces, date-only values, a ``T`` separator and fractional seconds.
    """
    return _parse_timestamp_if_matches(
        text, rf" *{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.\d+)?)? *"
    )


def _parse_timestamp_if_matches(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ntz"))


def time_bin(timestamp: ColumnOrName) -> Column:
    """Return the time-of-day bin for ``timestamp``. Nulls map to night."""
    bin_by_hour = [NIGHT] * 24
    for name, (first_hour, last_hour) in DAYTIME_HOURS.items():
        bin_by_hour[first_hour : last_hour + 1] = [name] * (last_hour + 1 - first_hour)
    return coalesce(
        get(array_literal(bin_by_hour, "string"), hour(timestamp)), lit(NIGHT)
    )


def time_bin_rank(bin_name: ColumnOrName) -> Column:
    """Return a time bin's 1-based display position. Unknown bins rank the same as night."""
    position = array_position(array_literal(TIME_BINS, "string"), as_column(bin_name))
    return when(position > 0, position).otherwise(len(TIME_BINS))


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of ``timestamp``."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring(date_of(timestamp).cast("string"), 1, 7)


def month_start(month: ColumnOrName) -> Column:
    """Return the first date of a ``yyyy-MM`` month."""
    return concat(as_column(month), lit("-01")).cast("date")


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the number of calendar months since year 0, for computing month differences."""
    return year(timestamp) * 12 + F.month(timestamp) - 1


def next_month(month: ColumnOrName) -> Column:
    """Return the month following a ``yyyy-MM`` month, in the same format."""
    return month_of(add_months(month_start(month), 1))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (as_column(end) - as_column(start)).cast("long")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return call_function("div", as_column(end) - as_column(start), lit(MICROSECOND))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    return micros_between(expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp)


def time_slot(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains ``timestamp``."""
    return floor(epoch_micros(timestamp) / (duration // MICROSECOND))
