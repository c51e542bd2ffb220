"""Helpers for manually entered dates, integer month indexes and UTC days.

Nothing here depends on the session's time zone.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    month,
    pmod,
    regexp_replace,
    regexp_substr,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from quilate.errors import ConfigurationError

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH_YEAR = 1970

_YEAR = r"(?!0000)\d{4}"
_CLOCK = r"(?:[01]\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:[.,]\d+)?)?)?"
_ISO_TIME = rf"[T ]{_CLOCK}(?:Z|[+-]{_CLOCK})?"
_DASHED = rf"^{_YEAR}-(?:\d\d?-\d\d?|\d\d-\d\d{_ISO_TIME})\z"
_YEAR_LAST = rf"^(\d\d?)/(\d\d?)/({_YEAR})\z"
_YEAR_FIRST = rf"^({_YEAR})/(\d\d?)/(\d\d?)\z"
_COMPACT = rf"^({_YEAR})(\d\d)(\d\d)(?:{_ISO_TIME})?\z"
_RUN_ID = rf"^{_YEAR}\d{{4}}_(?:[01]\d|2[0-3])[0-5]\d\z"


def parse_date(text: Column) -> Column:
    """Parse trimmed text as a date; null unless it is a valid date in a supported format.

    Supports ``2024-3-5``, ``5/3/2024``, ``2024/3/5``, ``20240305`` and ISO date-times, whose date
    is used as written regardless of offset. Year-last dates are parsed day-first, falling back to
    month-first only if that is invalid, as in ``12/25/2024``.
    """

    def try_parse(pattern: str, replacement: str) -> Column:
        return regexp_replace(text, pattern, replacement).try_cast("date")

    return (
        when(text.rlike(_DASHED), text.try_cast("date"))
        .when(
            text.rlike(_YEAR_LAST),
            coalesce(
                try_parse(_YEAR_LAST, "$3-$2-$1"), try_parse(_YEAR_LAST, "$3-$1-$2")
            ),
        )
        .when(text.rlike(_YEAR_FIRST), try_parse(_YEAR_FIRST, "$1-$2-$3"))
        .when(text.rlike(_COMPACT), try_parse(_COMPACT, "$1-$2-$3"))
    )


def month_number(day: Column | str) -> Column:
    """Return the date's month index: the number of months since January 1970."""
    return year(day) * 12 + month(day) - (_EPOCH_YEAR * 12 + 1)


def month_end(month_index: Column | str) -> Column:
    """Return the last day of the month for an index from :func:`month_number`."""
    return add_months(lit(date(_EPOCH_YEAR, 1, 31)), month_index)


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the timestamp's bucket index, counting ``bucket_micros``-wide buckets from the epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def elapsed(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    """Return the time from start to end in fractional units; negative if end precedes start."""
    return (unix_micros(end) - unix_micros(start)) / unit_micros


def run_start(run_id: Column | str) -> Column:
    """Parse a ``yyyyMMdd_HHmm`` run id as a UTC timestamp; null for any other id."""
    timestamp_text = regexp_substr(run_id, lit(_RUN_ID))
    return try_to_timestamp(concat(timestamp_text, lit("Z")), lit("yyyyMMdd_HHmmX"))


def as_date(value: date | str) -> date:
    """Convert a parameter given as a date or a ``YYYY-MM-DD`` string to a date."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    try:
        return datetime.strptime(value, "%Y-%m-%d").date()
    except (TypeError, ValueError):
        raise ConfigurationError(
            f"expected a date as YYYY-MM-DD, got {value!r}"
        ) from None


def last_closed_month(as_of: date | str) -> int:
    """Return the index of the latest month that is complete on the as-of date."""
    day = as_date(as_of)
    is_month_open = day != _end_of_month(day)
    return (day.year - _EPOCH_YEAR) * 12 + day.month - 1 - is_month_open


def month_ends(start_date: date | str, end_date: date | str) -> list[date]:
    """Return every month end from ``start_date`` to ``end_date``, inclusive."""
    dates = []
    current = _end_of_month(as_date(start_date))
    while current <= as_date(end_date):
        dates.append(current)
        current = _end_of_month(current + timedelta(days=1))
    return dates


def _end_of_month(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
