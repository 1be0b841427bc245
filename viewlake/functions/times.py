"""Session-independent date and ``timestamp_ntz`` expressions.

The lake stores UTC wall-clock times as ``timestamp_ntz``. Spark's ``date_format``, ``date_trunc`` and
``unix_micros`` convert through the session time zone and shift timestamps that fall in a daylight-saving
gap. These expressions return the same result regardless of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    floor,
    hour,
    instr,
    lit,
    month,
    replace,
    rpad,
    timestamp_add,
    to_date,
    trunc,
    unix_micros,
    when,
    year,
)

TIME_GRAINS = ("day", "week", "month")

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_TIME_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?\z"


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(time: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(time)


def format_year_month(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return date_format(to_calendar_date(time), "yyyy-MM")


def truncate_to_month(time: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the formatted string."""
    return trunc(to_calendar_date(time), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def truncate_to_grain(time: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the start date of its day, week or month."""
    if grain not in TIME_GRAINS:
        raise ValueError(f"grain must be one of {TIME_GRAINS}, not {grain!r}")
    return (
        to_calendar_date(time)
        if grain == "day"
        else trunc(to_calendar_date(time), grain)
    )


def hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp_add(
        "HOUR", hour(time), to_calendar_date(time).cast("timestamp_ntz")
    )


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_add("SECOND", lit(seconds), time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def time_bucket_index(time: Column, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket containing ``time``. The index is non-decreasing in time."""
    return floor((time - timestamp_ntz_literal(date.min)).cast("bigint") / seconds)


def iso_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, with six fractional digits unless they are all zero."""
    text = replace(time.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, instr(text, ".") + 6, "0")).otherwise(
        text
    )


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits, returning null for invalid input."""
    return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date of exactly eight digits, returning null for invalid input."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(
        text.rlike(rf"\A{_YEAR_PATTERN}[0-9]{{4}}\z"), iso_date.try_cast("date")
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(date(1970, 1, 1))
    )
