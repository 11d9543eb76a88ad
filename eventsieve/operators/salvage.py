"""Recover events from malformed JSON.

Instead of repairing syntax, this searches for the three keys and their values, regardless of quoting
and separators. They form an event if they lie between the same two braces and are either all on one
line or on one line each, as in pretty-printed files. Fragments of two malformed lines are therefore never
combined. Recovered events must pass normal validation, and possibly truncated values are discarded.
"""

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.splitting import text_between_records
from eventsieve.functions.sql import let, is_in, quote
from eventsieve.operators.validation import validate_records, valid_events
from eventsieve.schema import EVENT_KEY

_QUOTES = "\"'“”‘’"

# A closing quote followed by a word character actually opens the next string, after a truncation.
_STRING = r'"[^"\\\n]*(?:\\.[^"\\\n]*)*+"(?!\w)'
_MISQUOTED = r"['“‘](?:[^'”’\\\n]|\\.)*+['”’](?!\w)"

# A number or unquoted word is only known to be complete if a delimiter follows it.
_UNQUOTED_VALUE = r"[\w.:+-]++(?=\s*[,}\n]|\s+[\"'])"
_FLAT_ARRAY = rf'\[(?:{_STRING}|[^"\[\]{{}}])*+\]'
_NO_VALUE = r"(?<=[:=])|(?<=[:=] )|\z"


def _nested_object_pattern(stop: str = "", depth: int = 4) -> str:
    inner = f"|{_nested_object_pattern(stop, depth - 1)}" if depth > 1 else ""
    return rf"\{{(?:{_STRING}|[^{{}}{stop}]{inner})*+\}}"


def _key_pattern(name: str) -> str:
    """Build a regex matching a key up to its value. Any quote style is accepted; only unquoted keys need a separator."""
    return rf"(?<![\w\\{_QUOTES}])(?:[{_QUOTES}]{name}[{_QUOTES}][ \t]*+[:=]?+|{name}[ \t]*+[:=])[ \t]*+"


def _fragment_pattern() -> str:
    """Build a regex matching a candidate event: one member per line until a key repeats, or the rest of a line."""
    any_key = _key_pattern(f"(?:{'|'.join(EVENT_KEY)})")
    # An empty capture group marks its key as seen: once set, its backreference always matches.
    unseen_key = "|".join(
        rf"(?!\{group}){_key_pattern(name)}()"
        for group, name in enumerate(EVENT_KEY, start=1)
    )
    other_key = rf"(?!{any_key})(?:{_STRING}|{_MISQUOTED}|\w++)[ \t]*+:[ \t]*+"
    value = (
        rf"{_STRING}|{_MISQUOTED}|{_FLAT_ARRAY}|{_nested_object_pattern()}|[\w.:+-]++"
    )
    member_line = rf"(?:{unseen_key}|{other_key})(?:{value})[ \t,]*+(?=[\r\n}}]|\z)"
    inline_object = _nested_object_pattern(stop=r"\n")
    inline_members = (
        rf"(?:{_STRING}|[:=][ \t]*(?:{_MISQUOTED}|{inline_object})|[^{{}}\n])++\}}?"
    )
    return rf"(?<![^\n])(?=[ \t]*+{any_key})(?:\s*+{member_line})++(?:\s*+[,}}])?|(?={any_key}){inline_members}"


def _event_pattern() -> str:
    """Build a regex matching a fragment, starting at any event key.

    Groups 1 to 3 capture the last value of each of the three keys, and are empty if that value is malformed.
    """
    value = rf"({_STRING}|{_MISQUOTED}|{_UNQUOTED_VALUE}|{_FLAT_ARRAY}|{_nested_object_pattern()}|{_NO_VALUE})"
    members = "|".join(_key_pattern(name) + value for name in EVENT_KEY)
    any_key = _key_pattern(f"(?:{'|'.join(EVENT_KEY)})")
    return rf"(?={any_key})(?:{members}|{_STRING}|:[ \t]*{_nested_object_pattern()}|[^{{}}])++\}}?"


def select_malformed_records(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols``, ``damage`` and ``text`` for skipped records that may contain recoverable events."""
    damage_expr = f"""CASE
        WHEN reason != {quote(schema.BAD_JSON)} THEN 'wrapped in another object'
        WHEN regexp_count(raw, '[{{]') > regexp_count(raw, '[}}]') THEN 'cut off or left open'
        ELSE 'bad syntax' END"""
    candidates = validated.filter(
        is_in("reason", (schema.BAD_JSON, schema.MISSING_KEY["user_id"]))
    )
    return candidates.selectExpr(
        *passthrough_cols, f"{damage_expr} AS damage", "raw AS text"
    )


def extract_unparsed_text(
    df: DataFrame, text_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols``, ``damage`` and ``text`` where the text between records may contain events."""
    unparsed = df.selectExpr(
        *passthrough_cols,
        "'lost opening brace' AS damage",
        f"{text_between_records(text_col)} AS text",
    )
    return unparsed.filter("contains(text, 'event_time')")


def salvage_events(malformed: DataFrame) -> DataFrame:
    """Explode ``text`` into the valid events recovered from it, each with its fragment number as ``piece_no``."""
    passthrough_cols = [name for name in malformed.columns if name != "text"]
    pattern = quote(_event_pattern())
    fragments_expr = f"regexp_extract_all(text, {quote(_fragment_pattern())}, 0)"
    fragments = malformed.selectExpr(
        *passthrough_cols, f"posexplode({fragments_expr}) AS (place, piece)"
    )
    members = (
        f"""'"{name}":' || {_as_json(f"regexp_extract(piece, {pattern}, {group})")}"""
        for group, name in enumerate(EVENT_KEY, start=1)
    )
    # A missing brace can turn most of a file into one record, so rebalance the fragments to avoid skew.
    rebuilt = fragments.hint("rebalance").selectExpr(
        *passthrough_cols,
        "place",
        f"'{{' || concat_ws(',', {', '.join(members)}) || '}}' AS raw",
    )
    return valid_events(
        validate_records(rebuilt), *passthrough_cols, "place + 1L AS piece_no"
    )


def _as_json(value: str) -> str:
    """Build a SQL expression that normalizes a value to JSON by replacing invalid quotes and quoting bare words."""
    json_pattern = quote(
        r'\A(?:["\[{]|(?:true|false|null|-?(?:0|[1-9]\d*)(?:\.\d+)?)?\z)'
    )
    unquoted = r"replace(substring(found, 2, length(found) - 2), '\\\'', '\'')"
    escaped = rf"""regexp_replace({unquoted}, '(?<!\\\\)"', '\\\\"')"""
    normalized = f"""CASE
        WHEN found RLIKE {json_pattern} THEN found
        WHEN found RLIKE {quote(f"^[{_QUOTES}]")} THEN '"' || {escaped} || '"'
        ELSE '"' || found || '"' END"""
    return let(rf"replace({normalized}, '\t', '\\t')", found=value)
