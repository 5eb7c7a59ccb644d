"""SQL expressions for calendar quarters and wall-clock times, independent of the session time zone."""

from __future__ import annotations


def quarter_of(timestamp: str) -> str:
    """Return the calendar quarter of a date or ``timestamp_ntz``, formatted as ``YYYYQn``."""
    return _format_quarter(f"year({timestamp})", f"quarter({timestamp})")


def is_valid_quarter(quarter: str) -> str:
    """Check that the string is exactly four ASCII digits, ``Q`` and a digit from 1 to 4."""
    return rf"({quarter} RLIKE r'\A[0-9]{{4}}Q[1-4]\z')"


def quarter_to_index(quarter: str) -> str:
    """Convert a valid quarter to an integer index, where consecutive quarters differ by one."""
    return f"(try_cast(left({quarter}, 4) AS int) * 4 + try_cast(right({quarter}, 1) AS int) - 1)"


def index_to_quarter(index: str) -> str:
    """Convert a quarter index to ``YYYYQn``. Inverse of :func:`quarter_to_index`."""
    return _format_quarter(f"({index}) DIV 4", f"({index}) % 4 + 1")


def to_local_time(timestamp: str, utc_offset_minutes: str) -> str:
    """Convert a UTC timestamp to local time. A null offset means the timestamp is already local."""
    return f"({timestamp} + coalesce({utc_offset_minutes}, 0) * INTERVAL 1 MINUTE)"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return f"(CAST(date({timestamp}) AS timestamp_ntz) + hour({timestamp}) * INTERVAL 1 HOUR)"


def ceil_to_date(timestamp: str) -> str:
    """Round a timestamp up to a date. A timestamp at exactly 00:00 keeps its date."""
    return f"date_add(date({timestamp} - INTERVAL 1 MICROSECOND), 1)"


def _format_quarter(year: str, quarter_of_year: str) -> str:
    return f"concat(lpad(string({year}), 4, '0'), 'Q', string({quarter_of_year}))"
