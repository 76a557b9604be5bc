"""Column expressions for timezone-naive timestamps.

All timestamps are ``timestamp_ntz``. Spark's ``date_format``, ``date_trunc``, ``timestampdiff`` and
``timestamp_seconds`` convert through the session time zone and shift values that fall in a daylight-saving
gap, so use these functions instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Help-desk local time is UTC+3, assumed to be eight hours ahead of the keyed feed's timestamps.
DESK_UTC_OFFSET_HOURS = 3
DESK_SHIFT_HOURS = 8
# Actual UTC offsets of the time zone abbreviations used by the keyed feed.
ZONE_OFFSET_HOURS = {"EST": -5, "EDT": -4}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Inclusive bounds of years 1 to 9999, in epoch seconds.
_FIRST_EPOCH_SECOND = -62_135_596_800
_LAST_EPOCH_SECOND = 253_402_300_799

_TIMESTAMP_PREFIX_PATTERN = (
    r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(?: |\z)"
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def source_time(text: Column | str) -> Column:
    """Parse a timestamp string like ``2024-11-05 09:12:40 EST``, ignoring the time zone; null if invalid."""
    return F.regexp_extract(text, _TIMESTAMP_PREFIX_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def split_timestamp_text(text: Column | str) -> tuple[Column, Column, Column]:
    """Split a timestamp string into date, time and zone on the first two spaces. Missing parts are null."""
    parts = F.split(text, " ", 3)
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


def compose_timestamp(date_text: Column | str, time_text: Column | str) -> Column:
    """Combine ``yyyy-MM-dd`` and ``HH:mm:ss`` strings into a timestamp; null if invalid."""
    return source_time(F.concat(date_text, F.lit(" "), time_text))


def shift_hours(time: Column | str, hours: int) -> Column:
    """Add ``hours`` to a timestamp, rolling the date over as needed."""
    return _to_column(time) + F.expr(f"INTERVAL {hours:d} HOURS")


def desk_time(text: Column | str, hours: int = DESK_SHIFT_HOURS) -> Column:
    """Parse a keyed feed timestamp string and shift it to help-desk local time."""
    return shift_hours(source_time(text), hours)


def zone_offset_hours(zone: Column | str) -> Column:
    """Return the UTC offset in hours for a time zone abbreviation, or null if unknown."""
    return F.try_element_at(
        F.create_map(
            *[F.lit(part) for pair in ZONE_OFFSET_HOURS.items() for part in pair]
        ),
        zone,
    )


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a keyed feed timestamp string to UTC using its time zone suffix; null if the zone is unknown."""
    _, _, zone = split_timestamp_text(text)
    return source_time(text) - zone_offset_hours(zone).cast("interval hour")


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC; null outside years 1 to 9999."""
    seconds = _to_column(seconds)
    valid_seconds = F.when(
        seconds.between(_FIRST_EPOCH_SECOND, _LAST_EPOCH_SECOND), seconds
    )
    return F.expr(_EPOCH) + valid_seconds.cast("interval second")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def descending_time_key(time: Column | str) -> Column:
    """Return a sort key that orders timestamps latest first, for use in a struct or an ascending sort."""
    return F.expr(_EPOCH) - _to_column(time)


def day_of(time: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(time).cast("date")


def month_of(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(time), "month")


def week_of(time: Column | str) -> Column:
    """Return the Monday that starts the timestamp's week."""
    return F.trunc(day_of(time), "week")


def hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + F.hour(time).cast("interval hour")


def split_date_time(time: Column | str) -> tuple[Column, Column]:
    """Split a timestamp into a date and an ``HH:mm:ss`` string."""
    return day_of(time), F.substring(
        F.substring_index(_to_column(time).cast("string"), " ", -1), 1, 8
    )


def null_if_out_of_range(time: Column | str) -> Column:
    """Replace timestamps outside years 1 to 9999 with null."""
    return F.when(F.year(time).between(1, 9999), _to_column(time))


def format_cursor_text(text: Column | str, separator: str = "+") -> Column:
    """Join a timestamp string's date and time with ``separator``, dropping the zone and fractional seconds."""
    return F.concat(
        F.substring(text, 1, 10), F.lit(separator), F.substring(text, 12, 8)
    )


def format_cursor(time: Column | str, separator: str = " ") -> Column:
    """Format a timestamp as a request cursor. Use a space separator for JSON bodies and ``+`` for URLs."""
    return format_cursor_text(null_if_out_of_range(time).cast("string"), separator)


def load_date(run_date: date | None = None) -> Column:
    """Return the load date for new rows: ``run_date`` when rerunning a given day, otherwise the current date."""
    return (
        F.current_date()
        if run_date is None
        else F.lit(run_date.isoformat()).cast("date")
    )
