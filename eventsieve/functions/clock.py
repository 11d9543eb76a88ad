"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import UTC, datetime

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def slot(timestamp: str, seconds: int) -> str:
    """Return the index of the ``seconds``-wide bucket containing ``timestamp``, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def bucket_start(timestamp: str, seconds: int) -> str:
    """Round ``timestamp`` down to a multiple of ``seconds``."""
    return f"timestamp_seconds({slot(timestamp, seconds)} * {seconds})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(int({slot(timestamp, DAY)}))"


def utc_week_start(timestamp: str) -> str:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return f"date_sub({utc_date(timestamp)}, weekday({utc_date(timestamp)}))"


def format_utc(timestamp: str) -> str:
    """Format ``timestamp`` as ``yyyy-MM-ddTHH:mm:ssZ``, truncated to seconds. The strings sort chronologically."""
    utc_ntz = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_seconds({timestamp}) * INTERVAL '1' SECOND"
    return f"concat(replace(string({utc_ntz}), ' ', 'T'), 'Z')"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def timestamp_literal(dt: datetime) -> str:
    """Return the SQL timestamp literal for ``dt``, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return f"TIMESTAMP_LTZ '{aware_dt.astimezone(UTC).isoformat()}'"
