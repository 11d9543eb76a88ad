"""Validate raw JSON records and split them into typed events and skipped records."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.iso8601 import is_blank, parse_timestamp
from eventsieve.functions.json_values import (
    as_id,
    top_level_values,
    value_kind,
    value_text,
)
from eventsieve.functions.plain_record import (
    extract_plain_fields,
    parse_plain_timestamp,
)
from eventsieve.functions.sql import let, is_in, quote
from eventsieve.schema import EVENT_KEY

# Maximum number of characters of an unparseable record to include in the audit output.
EVIDENCE_LENGTH = 300

_UNPARSEABLE_REASONS = (schema.BAD_JSON, *schema.MISSING_KEY.values())

_FAST_PATH_RESULT = """struct(
    string(NULL) AS reason, bigint(plain[0]) AS user_id, plain_time AS event_time, plain[2] AS event_type,
    plain[0] AS user_id_text, plain[1] AS event_time_text, plain[2] AS event_type_text,
    IF(endswith(plain[3], '"'), 'string', 'number') AS user_id_kind, 'string' AS event_time_kind)"""


def validate_records(records: DataFrame) -> DataFrame:
    """Validate the JSON text in ``raw``, preserving all input columns and adding:

    - ``reason``: the first failed check, or null for a valid record;
    - ``user_id``, ``event_time``, ``event_type``: typed values, each set if valid even when another is not;
    - ``user_id_text``, ``event_time_text``, ``event_type_text``: the original values as text;
    - ``user_id_kind``, ``event_time_kind``: the JSON types of those two fields.
    """
    validated = records.selectExpr(
        "*",
        f"{extract_plain_fields('raw')} AS plain",
        f"{parse_plain_timestamp('plain')} AS plain_time",
        f"IF(plain_time IS NOT NULL, {_FAST_PATH_RESULT}, {_full_validation_expr()}) AS verdict",
    )
    # The generator blocks predicate pushdown, which would duplicate the parsing in every downstream filter.
    return validated.selectExpr(
        "* EXCEPT (plain, plain_time, verdict)", "inline(array(verdict))"
    )


def valid_events(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the three typed event columns from valid records, without deduplicating."""
    return validated.filter("reason IS NULL").selectExpr(*passthrough_cols, *EVENT_KEY)


def skipped_records(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, the skip reason and the offending input from skipped records.

    The input is the truncated raw text for malformed JSON or missing keys, otherwise the three field values.
    """
    is_unparseable = is_in("reason", _UNPARSEABLE_REASONS)
    return validated.filter("reason IS NOT NULL").selectExpr(
        *passthrough_cols,
        "reason",
        f"IF({is_unparseable}, substring(raw, 1, {EVIDENCE_LENGTH}), NULL) AS raw",
        *(f"IF({is_unparseable}, NULL, {key}_text) AS {key}" for key in EVENT_KEY),
    )


def clear_valid_record_text(validated: DataFrame) -> DataFrame:
    """Set the text columns of valid records to null to reduce storage size."""
    text_cols = (
        "raw",
        *(f"{key}_text" for key in EVENT_KEY),
        "user_id_kind",
        "event_time_kind",
    )
    return validated.selectExpr(
        f"* EXCEPT ({', '.join(text_cols)})",
        *(f"IF(reason IS NULL, NULL, {name}) AS {name}" for name in text_cols),
    )


def _event_key_struct(build_field_expr: Callable[[str], str]) -> str:
    return (
        f"struct({', '.join(f'{build_field_expr(key)} AS {key}' for key in EVENT_KEY)})"
    )


def _full_validation_expr() -> str:
    """Build the SQL expression that validates any record from the JSON text of its fields."""
    missing_key_cases = " ".join(
        f"WHEN kinds.{key} IS NULL THEN {quote(schema.MISSING_KEY[key])}"
        for key in EVENT_KEY
    )
    reason_expr = f"""CASE
        WHEN sent IS NULL THEN {quote(schema.BAD_JSON)}
        {missing_key_cases}
        WHEN kinds.event_time != 'string' THEN {quote(schema.TIME_NOT_A_STRING)}
        WHEN moment IS NULL AND {is_blank("texts.event_time")} THEN {quote(schema.TIME_EMPTY)}
        WHEN moment IS NULL THEN {quote(schema.TIME_NOT_ISO)}
        WHEN account IS NULL THEN {quote(schema.BAD_USER_ID)} END"""
    result_expr = f"""struct(
        {reason_expr} AS reason, account AS user_id, moment AS event_time,
        IF(kinds.event_type = 'null', 'None', texts.event_type) AS event_type,
        texts.user_id AS user_id_text, texts.event_time AS event_time_text, texts.event_type AS event_type_text,
        kinds.user_id AS user_id_kind, kinds.event_time AS event_time_kind)"""
    return let(
        result_expr,
        sent=top_level_values("raw", EVENT_KEY),
        kinds=_event_key_struct(
            lambda key: value_kind(f"sent[{EVENT_KEY.index(key)}]")
        ),
        texts=_event_key_struct(
            lambda key: value_text(f"sent[{EVENT_KEY.index(key)}]", f"kinds.{key}")
        ),
        moment=f"IF(kinds.event_time = 'string', {parse_timestamp('texts.event_time')}, NULL)",
        account=as_id("kinds.user_id", "texts.user_id"),
    )
