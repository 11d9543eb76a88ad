"""Diagnostics for skipped records: what was expected, what was found, and at which position."""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve import schema
from eventsieve.functions.iso8601 import valid_prefix_length
from eventsieve.functions.sql import quote

# Lets the task functions below run on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of characters to show, starting at the error position.
EXCERPT_LENGTH = 40

# Maps error message prefixes from Python's JSON parser to (diagnosis, expected).
_SYNTAX_ERRORS = {
    "Expecting property name": ("key is not double-quoted", "a key in double quotes"),
    "Expecting ':'": ("colon is missing", "':' after the key"),
    "Expecting ','": ("unexpected text after a value", "',' or a closing bracket"),
    "Expecting value": ("value is missing or not JSON", "a JSON value"),
    "Unterminated string": ("string never closes", "a closing double quote"),
    "Invalid control character": (
        "raw control character in a string",
        "an escape such as \\t",
    ),
    "Invalid \\": ("unknown escape in a string", 'one of "\\/bfnrt or uXXXX after \\'),
}
_UP_TO_CONSTANT = re.compile(r'(?:"(?:[^"\\]|\\.)*+"|(?!NaN|-?Infinity)[^"])*+')
_UP_TO_TRAILING_COMMA = re.compile(
    r'(?:"(?:[^"\\]|\\.)*+"|[^",]|,(?![ \t\r\n]*[]}]))*+(?=,)'
)
_KEY_OR_BRACE = re.compile(r'("(?:[^"\\]|\\.)*+")(\s*:\s*)?|[{}]')

# Maps patterns of non-ISO-8601 timestamps to their diagnosis. The first match takes precedence.
_TIME_ERRORS = {
    r"^\d{10}(\d{3})?$": "event_time is an epoch number in a string",
    r"^\d\d?[/.]\d\d?[/.]\d{4}": "event_time has the year last",
    r"^\d\d:\d\d": "event_time has no date",
    r"^\d{4}(-\d\d)?$": "event_time has an incomplete date",
    r"^\d{4}-(\d-\d|\d\d-\d(?!\d))": "event_time lacks zero padding",
    r"\d ?[A-Za-z][A-Za-z_/]+$": "event_time has a zone name",
    r"\dz$": "event_time ends in a lower-case z",
    r"[+-]\d\d:?\d\dZ$": "event_time has both an offset and Z",
}


def diagnose(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per skipped record with ``passthrough_cols``, ``reason`` and these columns:

    - ``diagnosis``: the error category, from a small fixed set suitable for grouping;
    - ``expected``: what would have been accepted;
    - ``position``: the 1-based character position of the error within the record;
    - ``found``: an excerpt starting at that position, empty at the end of the record.
    """
    locate_udf = F.arrow_udf(
        _locate_errors, "diagnosis STRING, expected STRING, position BIGINT"
    )
    skipped = validated.filter("reason IS NOT NULL")
    parsed = skipped.withColumn("located", locate_udf("raw", "reason"))
    return parsed.selectExpr(
        *passthrough_cols, "reason", "raw", f"{_diagnosis_expr()} AS fault"
    ).selectExpr(
        *passthrough_cols,
        "reason",
        "fault.*",
        f"substring(raw, int(fault.position), {EXCERPT_LENGTH}) AS found",
    )


def _locate_errors(texts: pa.Array, reasons: pa.Array) -> pa.Array:
    result_type = pa.struct(
        [
            ("diagnosis", pa.string()),
            ("expected", pa.string()),
            ("position", pa.int64()),
        ]
    )
    return pa.array(
        list(map(_locate_error, texts.to_pylist(), reasons.to_pylist())), result_type
    )


def _locate_error(text: str, reason: str) -> tuple[str | None, str | None, int]:
    """Return (diagnosis, expected, position) for a record. For an invalid value, only the position is set."""
    if reason == schema.BAD_JSON:
        return _diagnose_syntax_error(text)
    for key, missing_reason in schema.MISSING_KEY.items():
        if reason == missing_reason:
            return _diagnose_missing_key(text, key)
    key = "user_id" if reason == schema.BAD_USER_ID else "event_time"
    return (
        None,
        None,
        max(
            match.end()
            for name, depth, match in _iter_json_keys(text)
            if name == key and depth == 1
        )
        + 1,
    )


def _iter_json_keys(text: str) -> Iterator[tuple[str, int, re.Match]]:
    """Yield (name, object nesting depth, match) for each key in valid JSON. The match ends where the value starts."""
    depth = 0
    for match in _KEY_OR_BRACE.finditer(text):
        depth += (match[0] == "{") - (match[0] == "}")
        if match[2]:
            yield json.loads(match[1]), depth, match


def _diagnose_missing_key(text: str, key: str) -> tuple[str, str, int]:
    variant_pattern = re.compile(rf"\s*{key.replace('_', '[_ -]?')}\s*", re.IGNORECASE)
    problem, position = "absent", len(text)
    for name, depth, match in _iter_json_keys(text):
        if depth == 1 and variant_pattern.fullmatch(name):
            problem = "misspelled"
            position = match.start() + 1
            break
        if name == key and problem == "absent":
            problem = "not at the top level"
            position = match.start() + 1
    return f"{key} is {problem}", f'the top-level key "{key}"', position


def _diagnose_syntax_error(text: str) -> tuple[str, str, int]:
    """Reparse with Python's JSON parser to get the error's cause and position, which validation does not report."""

    def reject_constant(_: str) -> None:
        raise json.JSONDecodeError(
            "Expecting value", text, _UP_TO_CONSTANT.match(text).end()
        )

    try:
        json.loads(text, parse_constant=reject_constant, parse_int=str)
    except json.JSONDecodeError as error:
        comma_match = _UP_TO_TRAILING_COMMA.match(text)
        if comma_match and comma_match.end() <= error.pos:
            return "trailing comma", "another member after ','", comma_match.end() + 1
        known_errors = (
            details
            for prefix, details in _SYNTAX_ERRORS.items()
            if error.msg.startswith(prefix)
        )
        diagnosis, expected = next(known_errors, ("malformed JSON", "strict JSON"))
        return (
            ("record ends too early" if error.pos >= len(text) else diagnosis),
            expected,
            error.pos + 1,
        )
    except RecursionError:
        pass
    return "malformed JSON, nested too deeply to say where", "strict JSON", 1


def _diagnosis_expr() -> str:
    """Build a SQL expression that maps a record's skip reason to a (diagnosis, expected, position) struct."""

    def error_struct(diagnosis: str, expected: str, position: str) -> str:
        return f"struct({diagnosis} AS diagnosis, {quote(expected)} AS expected, bigint({position}) AS position)"

    error_exprs = dict.fromkeys(
        (schema.BAD_JSON, *schema.MISSING_KEY.values()), "located"
    )
    time_position = "located.position"
    expected_iso = "an ISO-8601 string such as 2025-03-04T05:06:07Z"
    prefix_length = valid_prefix_length("event_time_text")
    pattern_cases = " ".join(
        f"WHEN event_time_text RLIKE {quote(pattern)} THEN '{message}'"
        for pattern, message in _TIME_ERRORS.items()
    )
    time_diagnosis = f"""CASE {pattern_cases}
        WHEN {prefix_length} = 0 THEN 'event_time does not start with a date'
        WHEN {prefix_length} = length(event_time_text) THEN 'event_time names an impossible date'
        ELSE 'event_time has a bad time or offset' END"""
    error_exprs[schema.TIME_NOT_A_STRING] = error_struct(
        "'event_time is a JSON ' || event_time_kind", expected_iso, time_position
    )
    error_exprs[schema.TIME_EMPTY] = error_struct(
        "'event_time is ' || IF(event_time_text = '', 'empty', 'white space')",
        expected_iso,
        time_position,
    )
    error_exprs[schema.TIME_NOT_ISO] = error_struct(
        time_diagnosis,
        expected_iso,
        f"{time_position} + 1 + {prefix_length} % length(event_time_text)",
    )

    user_id_diagnosis = """CASE user_id_kind
        WHEN 'number' THEN 'user_id exceeds 64 bits'
        WHEN 'string' THEN 'user_id is text that spells no 64-bit integer'
        ELSE 'user_id is a JSON ' || user_id_kind END"""
    error_exprs[schema.BAD_USER_ID] = error_struct(
        user_id_diagnosis, "an integer of at most 64 bits", "located.position"
    )
    return f"CASE reason {' '.join(f'WHEN {quote(reason)} THEN {expr}' for reason, expr in error_exprs.items())} END"
