"""Column expressions for date parts, timestamp arithmetic and calendar labels.

Dates and hours are derived with epoch arithmetic, so they are always in UTC regardless of the
session time zone and need no per-row time zone lookup.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    format_string,
    get,
    lit,
    map_from_arrays,
    pmod,
    timestamp_micros,
    trunc,
    try_element_at,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Timestamp format used in CSV exports and message payloads.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Season-to-month mappings for reports, planning scenarios and the request form.
SEASONS = {
    "calendar": {
        "Winter": (12, 1, 2),
        "Spring": (3, 4, 5),
        "Summer": (6, 7, 8),
        "Autumn": (9, 10, 11),
    },
    "planning": {"Peak Season": (11, 12), "Slow Season": (6, 7)},
    "request": {"Peak Season": (11, 12), "Summer": (6, 7, 8)},
}
DEFAULT_SEASON = "Normal"


def timestamp_literal(value: datetime | str) -> Column:
    """Build a timestamp literal from a datetime or ISO string, treating naive values as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    offset_micros = lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def add_utc_months(timestamp: Column | str, months: Column | int) -> Column:
    """Add calendar months in UTC, clamping to month end and preserving the time of day."""
    start_date = utc_date(timestamp)
    offset_days = datediff(add_months(start_date, months), start_date)
    return add_seconds(timestamp, offset_days.cast("bigint") * SECONDS_PER_DAY)


def day_name(weekday: Column | str) -> Column:
    """Return the English name for a weekday number (Monday = 0)."""
    return get(lit(list(DAY_NAMES)), weekday)


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def format_hour(hour: Column | str) -> Column:
    """Format an hour as a zero-padded two-digit string."""
    return format_string("%02d", hour)


def season(month_no: Column, scheme: str = "calendar") -> Column:
    """Map a month number to its season in ``SEASONS[scheme]``, defaulting to ``DEFAULT_SEASON``."""
    season_by_month = {
        float(month): name
        for name, months in SEASONS[scheme].items()
        for month in months
    }
    season_map = map_from_arrays(
        lit(list(season_by_month)), lit(list(season_by_month.values()))
    )
    return coalesce(
        try_element_at(season_map, month_no.cast("double")), lit(DEFAULT_SEASON)
    )
