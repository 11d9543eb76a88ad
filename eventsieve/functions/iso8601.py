"""Strict ISO-8601 parsing.

A plain cast is not sufficient: it accepts ``2025``, ``2025-3-4`` and zone names, and it rejects compact
forms, week dates, comma fractions and offsets beyond 18 hours.
"""

from eventsieve.functions.clock import DAY, HOUR, MICROS_PER_SECOND, MINUTE
from eventsieve.functions.sql import let, quote

PADDING = r"\p{IsWhite_Space}*+"

# Timestamp formats that cover nearly all incoming events.
COMMON_TIMESTAMP_PATTERN = (
    r"[12]\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d))?"
)

_HOURS, _SIXTY = r"([01]\d|2[0-3])", r"([0-5]\d)"
_DATE = (
    r"(?!0000)(\d{4})(?<dash>-?)(?:(\d\d)\k<dash>(\d\d)|W(\d\d)(?:\k<dash>([1-7]))??)"
)
_TIME = rf"{_HOURS}(?:(?<colon>:?){_SIXTY}(?:\k<colon>{_SIXTY}(?:[.,](\d+))?)?)?"
_OFFSET = rf"([+-]){_HOURS}(?:(?<mark>:?){_SIXTY}(?:\k<mark>{_SIXTY})?)?"
_GRAMMAR = rf"(?s)\A{PADDING}{_DATE}(?:Z|.{_TIME}(?:Z|{_OFFSET})?)?{PADDING}\z"

# The capturing groups of the grammar, from left to right.
_GROUPS = (
    *("year", "dash", "month", "day", "week", "weekday"),
    *("hour", "colon", "minute", "second", "fraction"),
    *("sign", "offset_hour", "mark", "offset_minute", "offset_second"),
)

# The first second of year 1 and the last second of year 9999, in Unix epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def is_blank(text: str) -> str:
    """Check whether ``text`` is empty or contains only Unicode whitespace."""
    pattern = rf"\A{PADDING}\z"
    return f"({text} RLIKE {quote(pattern)})"


def cast_common_timestamp(text: str) -> str:
    """Cast text matching ``COMMON_TIMESTAMP_PATTERN`` as a fast path. Null means the full parser is needed."""
    return f"try_cast(IF(octet_length({text}) = 19, concat({text}, 'Z'), {text}) AS TIMESTAMP_LTZ)"


def parse_timestamp(text: str) -> str:
    """Parse ``text`` as a timestamp, returning null if it is not ISO-8601.

    Accepts a calendar or week date, extended or compact; then optionally any single separator
    and a time; then optionally ``Z`` or an offset. No offset means UTC. Leading and trailing whitespace
    is ignored, fractions are truncated to microseconds, and years range from 1 to 9999.
    """
    common_pattern = rf"\A{COMMON_TIMESTAMP_PATTERN}\z"
    return f"""coalesce(
        IF({text} RLIKE {quote(common_pattern)}, {cast_common_timestamp(text)}, NULL),
        IF({text} RLIKE {quote(_GRAMMAR)}, {_build_timestamp(text)}, NULL))"""


def valid_prefix_length(text: str) -> str:
    """Return the length of the prefix of ``text`` that matches the grammar, or 0 if it has no complete date."""
    pattern = rf"(?s)\A{PADDING}{_DATE}(?:.{_TIME}(?:Z|{_OFFSET})?|Z)?(?:{PADDING}\z)?"
    return f"length(regexp_extract({text}, {quote(pattern)}, 0))"


def _build_timestamp(text: str) -> str:
    """Build a timestamp from the captured groups of a string that matches the grammar."""
    group_refs = ",".join(f"${index}" for index in range(1, len(_GROUPS) + 1))
    offset = f"IF({_group('sign')} = '-', -1, 1) * {_seconds('offset_hour', 'offset_minute', 'offset_second')}"
    timestamp = f"timestamp_micros(whole * {MICROS_PER_SECOND} + int(rpad({_group('fraction')}, 6, '0')))"
    return let(
        f"IF(whole >= {_FIRST_SECOND} AND whole <= {_LAST_SECOND}, {timestamp}, NULL)",
        groups=f"split(regexp_replace({text}, {quote(_GRAMMAR)}, '{group_refs}'), ',')",
        whole=f"bigint(unix_date({_date()})) * {DAY} + {_seconds('hour', 'minute', 'second')} - {offset}",
    )


def _group(name: str) -> str:
    return f"groups[{_GROUPS.index(name)}]"


def _number(name: str) -> str:
    """Cast a captured group to an integer, defaulting to 0 if the group is absent."""
    return f"int(concat('0', {_group(name)}))"


def _seconds(hour: str, minute: str, second: str) -> str:
    return (
        f"({_number(hour)} * {HOUR} + {_number(minute)} * {MINUTE} + {_number(second)})"
    )


def _date() -> str:
    """Build a date from the captured groups, or null if it is invalid. Week 1 is the week containing 4 January."""
    year, week = _number("year"), _number("week")
    first_monday = f"next_day(make_date({year}, 1, 4), 'MON') - 7"
    return f"""CASE
        WHEN {_group("week")} = '' THEN
            try_cast(concat_ws('-', {_group("year")}, {_group("month")}, {_group("day")}) AS DATE)
        WHEN {week} >= 1 AND {week} <= weekofyear(make_date({year}, 12, 28)) THEN
            {first_monday} + (({week} - 1) * 7 + greatest({_number("weekday")} - 1, 0))
        END"""
