"""Fast path that lets typical records bypass full validation, which is several times more expensive.

A plain record has the three event keys, in any order, with a positive user id, a timestamp in a common format
and an event type without escapes. Its other values are nested at most two levels deep. A single regex validates
such a record as strict JSON and extracts its values.
"""

from eventsieve.functions.iso8601 import COMMON_TIMESTAMP_PATTERN, cast_common_timestamp
from eventsieve.functions.json_values import SCALAR, SPACE, STRING, UNESCAPED
from eventsieve.functions.sql import quote

_STRING_ARRAY = rf"\[{SPACE}(?:{STRING}(?:,{SPACE}{STRING})*+{SPACE})?\]"


def extract_plain_fields(raw: str) -> str:
    """Extract a string array of the user id, event time and event type in ``raw``, followed by match markers.

    The markers are the colon after the event type key, the closing brace and, for a quoted id, a quote. The
    fields are only valid if ``parse_plain_timestamp`` returns non-null for them.
    """
    member = "|".join(
        (
            r'"user_id": ?("?)([1-9]\d{0,17})\1',
            rf'"event_time": ?"({COMMON_TIMESTAMP_PATTERN})"',
            rf'"event_type"(:) ?"({UNESCAPED})"',
            rf'"(?!user_id"|event_time"|event_type")\w+": ?(?:{_value_pattern(2)})',
        )
    )
    record_or_catch_all = rf"\A\{{{_members_pattern(member)}(\}})\z|\A(?s:.*)"
    return f"""split(regexp_replace({raw}, {quote(record_or_catch_all)}, '$2"$3"$5"$4$6$1'), '"', 4)"""


def parse_plain_timestamp(fields: str) -> str:
    """Parse the timestamp from ``extract_plain_fields``. Returns null unless the record is plain, and thus valid."""
    return f"IF(startswith({fields}[3], ':}}') AND {fields}[0] != '', {cast_common_timestamp(f'{fields}[1]')}, NULL)"


def _members_pattern(member: str) -> str:
    return rf'{SPACE}(?:(?:{member})(?:,{SPACE}(?=")|{SPACE}(?=\}})))*+'


def _value_pattern(depth: int) -> str:
    if not depth:
        return SCALAR
    member = rf'"\w+": ?(?:{_value_pattern(depth - 1)})'
    return rf"{SCALAR}|\{{{_members_pattern(member)}\}}|{_STRING_ARRAY}"
