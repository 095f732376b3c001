"""Date and time expressions for TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Sentinel end timestamp for open-ended validity intervals.
OPEN_END = datetime(2222, 12, 31, 23, 59, 59)

_YEAR = "(?!0000)[0-9]{4}"
_TWO_DIGITS = "[0-9]{2}"
_TIME_OF_DAY = f"{_TWO_DIGITS}:{_TWO_DIGITS}:[0-5][0-9]"


def timestamp_literal(value: date | datetime) -> str:
    """Build a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return f"TIMESTAMP_NTZ '{value}'"


def parse_year_first(text: str) -> str:
    """Parse `text` strictly as yyyy-MM-dd HH:mm:ss, returning null for malformed or invalid timestamps."""
    pattern = rf"^{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS} {_TIME_OF_DAY}\z"
    return f"if({text} RLIKE r'{pattern}', try_cast({text} AS timestamp_ntz), NULL)"


def parse_day_first(text: str) -> str:
    """Parse `text` strictly as dd.MM.yyyy HH:mm:ss, returning null for malformed or invalid timestamps."""
    pattern = rf"^{_TWO_DIGITS}\.{_TWO_DIGITS}\.{_YEAR} {_TIME_OF_DAY}\z"
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"
    return f"if({text} RLIKE r'{pattern}', try_cast({iso_date} || substr({text}, 11) AS timestamp_ntz), NULL)"


def seconds_between(start: str, end: str) -> str:
    """Return `end` minus `start` in seconds as an exact signed decimal, including fractional seconds."""
    return f"CAST(({end}) - ({start}) AS decimal(18,6))"


def whole_seconds_between(start: str, end: str) -> str:
    """Return `end` minus `start`, rounded down to whole seconds."""
    return f"CAST(floor({seconds_between(start, end)}) AS bigint)"


def day_of(timestamp: str) -> str:
    """Cast `timestamp` to a date."""
    return f"CAST({timestamp} AS date)"


def week_start(timestamp: str) -> str:
    """Return the Monday on or before `timestamp`."""
    return f"trunc({day_of(timestamp)}, 'week')"


def month_start(timestamp: str) -> str:
    """Truncate `timestamp` to the first day of its month."""
    return f"trunc({day_of(timestamp)}, 'month')"


def year_start(timestamp: str) -> str:
    """Truncate `timestamp` to the first day of its year."""
    return f"trunc({day_of(timestamp)}, 'year')"


def hour_start(timestamp: str) -> str:
    """Truncate `timestamp` to the hour."""
    return f"(CAST({day_of(timestamp)} AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def half_hour_slot(timestamp: str) -> str:
    """Truncate to the minute, then round up to a 30-minute boundary: 10:30:59 -> 10:30, 10:31 -> 11:00."""
    return f"({hour_start(timestamp)} + INTERVAL 30 MINUTES * ceil(minute({timestamp}) / 30))"
