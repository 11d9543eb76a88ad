"""Validate records as strict JSON and extract their top-level values from the raw text.

Spark's JSON parser rejects long numbers, keys and strings as well as deep nesting, and it rounds numbers to
doubles. Neither should affect whether a record is valid, so the grammar is matched here instead: with a single
regex for shallow records, and token by token for the rest.
"""

from collections.abc import Sequence

from eventsieve.functions.iso8601 import PADDING
from eventsieve.functions.sql import let, quote

# JSON tokens, as defined in RFC 8259.
SPACE = r"[ \t\r\n]*+"
UNESCAPED = r'[^"\\\x00-\x1f]*+'
STRING = rf'"{UNESCAPED}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){UNESCAPED})*+"'
SCALAR = rf"{STRING}|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"

# Maximum nesting depth of arrays and objects that the regex matches, excluding the record itself.
MAX_REGEX_DEPTH = 3

_TOKEN = rf"(?s){SCALAR}|[^ \t\r\n]"
# In valid JSON, matches a bracket, a string, or a key with its string value or the first character of any other value.
_STRUCTURAL_TOKEN = rf"[\[\]{{}}]|{STRING}(?:{SPACE}:{SPACE}(?:{STRING}|.))?"
_INTEGER_TEXT = rf"\A{PADDING}([+-]?\d+){PADDING}\z"
_SURROGATE_PAIR = r"\\u[dD][89abAB]..\\u[dD][c-fC-F].."
_UP_TO_LONE_SURROGATE = (
    rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR}|\\(?!u[dD][89a-fA-F]).)*+)\\u...."
)


def top_level_values(raw: str, keys: Sequence[str]) -> str:
    """Return an array with the raw JSON value for each of ``keys``, or null if ``raw`` is not a JSON object.

    Duplicate keys resolve to their last value, and missing keys to an empty string.
    """
    member = "|".join(
        [
            *(rf'"{key}"{SPACE}:{SPACE}({_value_pattern(1)})' for key in keys),
            _other_member_pattern(keys),
        ]
    )
    record_or_catch_all = rf"\A\{{{_items_pattern(member, '}')}(\}})\z|\A(?s:.*)"
    # This delimiter cannot occur in valid JSON. The last group captures the closing brace to confirm a full match.
    group_refs = "\x01".join(f"${index}" for index in range(1, len(keys) + 2))
    return let(
        f"IF(found[{len(keys)}] = '}}', found, IF(endswith({raw}, '}}'), {_walk_tokens(raw, keys)}, NULL))",
        found=f"split(regexp_replace({raw}, {quote(record_or_catch_all)}, '{group_refs}'), '\x01')",
    )


def top_level_kinds(raw: str) -> str:
    """Return an array of each ``key`` and its last value's type (``kind``), or null if ``raw`` is not a JSON object."""
    depth_delta = "CASE WHEN right(mark, 1) IN ('{', '[') THEN 1 WHEN right(mark, 1) IN ('}', ']') THEN -1 ELSE 0 END"
    reversed_members = f"""aggregate(
        regexp_extract_all({raw}, {quote(_STRUCTURAL_TOKEN)}, 0),
        struct(0 AS depth, cast(array() AS ARRAY<STRING>) AS members),
        (walk, mark) -> struct(
            walk.depth + {depth_delta} AS depth,
            IF(walk.depth = 1 AND mark != '}}', array(mark) || walk.members, walk.members) AS members),
        walk -> walk.members)"""
    key = let(_unescape("quoted"), quoted=f"regexp_substr(member, {quote(STRING)})")
    deduplicated_pairs = (
        "filter(pairs, (pair, place) -> array_position(keys, pair.key) = place + 1)"
    )
    kinds = let(
        f"IF(size(array_distinct(keys)) = size(keys), pairs, {deduplicated_pairs})",
        pairs=f"transform({reversed_members}, member -> struct({key} AS key, {value_kind('right(member, 1)')} AS kind))",
        keys="pairs.key",
    )
    return f"IF({_is_object(raw)}, {kinds}, NULL)"


def value_kind(value: str) -> str:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; null if empty."""
    return f"""CASE left({value}, 1)
        WHEN '' THEN NULL WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""


def value_text(value: str, kind: str) -> str:
    """Convert a raw JSON value of the given ``value_kind`` to plain text.

    Strings are unescaped, with lone surrogates replaced by U+FFFD. Booleans become ``True`` and ``False`` and
    null stays null. Other values keep their original text, minus redundant whitespace and escapes.
    """
    normalized_string = let(
        "substring(listed, 2, length(listed) - 2)",
        listed=f"to_json(array({_unescape('part')}))",
    )
    normalized_token = f"CASE WHEN contains(part, '\\\\') THEN {normalized_string} WHEN part = '-0' THEN '0' ELSE part END"
    return f"""CASE
        WHEN {kind} = 'string' THEN {_unescape(value)}
        WHEN {kind} = 'number' AND {value} != '-0' THEN {value}
        WHEN {kind} = 'boolean' THEN IF({value} = 'true', 'True', 'False')
        WHEN {kind} != 'null'
            THEN array_join(transform(regexp_extract_all({value}, {quote(_TOKEN)}, 0), part -> {normalized_token}), '') END"""


def as_id(kind: str, text: str) -> str:
    """Cast a value, given as its ``value_kind`` and ``value_text``, to a 64-bit id, or null if it is invalid.

    Numbers are truncated toward zero, booleans become 1 and 0, and strings must represent an integer.
    """
    return f"""CASE {kind}
        WHEN 'string' THEN try_cast(regexp_extract({text}, {quote(_INTEGER_TEXT)}, 1) AS BIGINT)
        WHEN 'boolean' THEN bigint({text} = 'True')
        WHEN 'number' THEN try_cast({_integer_part(text)} AS BIGINT) END"""


def _is_object(raw: str) -> str:
    shallow_pattern = rf"\A(?:{_value_pattern(MAX_REGEX_DEPTH)})\z"
    return f"({raw} LIKE '{{%}}' AND ({raw} RLIKE {quote(shallow_pattern)} OR {_walk_tokens(raw, ())} IS NOT NULL))"


def _integer_part(number: str) -> str:
    """Return the signed integer part after applying the exponent. Exponent expansion is capped at 20 digits."""
    exponent = "double(coalesce(get(halves, 1), '0'))"
    num_digits = f"int(least(20, greatest(0, length(digits) - length(coalesce(get(sides, 1), '')) + {exponent})))"
    expanded = let(
        f"concat(IF(startswith({number}, '-'), '-0', '0'), rpad(digits, {num_digits}, '0'))",
        halves=f"split({number}, '[eE]')",
        sides="split(halves[0], '[.]')",
        digits="trim(LEADING '-0' FROM array_join(sides, ''))",
    )
    return f"IF({number} RLIKE '[eE]', {expanded}, substring_index({number}, '.', 1))"


def _unescape(string: str) -> str:
    sanitized = f"regexp_replace({string}, {quote(_UP_TO_LONE_SURROGATE)}, '$1\\uFFFD')"
    return f"""IF(contains({string}, '\\\\'), from_json('[' || {sanitized} || ']', 'ARRAY<STRING>')[0],
        substring({string}, 2, length({string}) - 2))"""


def _items_pattern(item: str, closing_bracket: str) -> str:
    return rf"{SPACE}(?:(?:{item}){SPACE}(?:,{SPACE}(?!\{closing_bracket})|(?=\{closing_bracket})))*+"


def _value_pattern(depth: int) -> str:
    if not depth:
        return SCALAR
    inner = _value_pattern(depth - 1)
    return rf"{SCALAR}|\{{{_items_pattern(f'{STRING}{SPACE}:{SPACE}(?:{inner})', '}')}\}}|\[{_items_pattern(inner, ']')}\]"


def _other_member_pattern(keys: Sequence[str]) -> str:
    """Build a regex for a member whose key is not in ``keys``. Excludes escaped keys, which could decode to one."""
    return rf'"(?!(?:{"|".join(keys)})"){UNESCAPED}"{SPACE}:{SPACE}(?:{_value_pattern(MAX_REGEX_DEPTH)})'


def _walk_tokens(raw: str, keys: Sequence[str]) -> str:
    """Compute ``top_level_values`` at any nesting depth using a state machine.

    Each token is validated against the previous token and the innermost open bracket. The state holds the stack
    of ``open`` brackets, innermost first, and the ``last`` token type: a punctuation mark, ``key`` or ``value``,
    or null after a syntax error. It also tracks the token span of each key's value.
    """
    innermost_bracket = "left(walk.open, 1)"
    token_type = f"""CASE
        WHEN token = '}}' THEN IF({innermost_bracket} = '{{' AND walk.last IN ('{{', 'value'), 'value', NULL)
        WHEN token = ']' THEN IF({innermost_bracket} = '[' AND walk.last IN ('[', 'value'), 'value', NULL)
        WHEN walk.last = 'value' THEN IF(token = ',' AND walk.open != '', ',', NULL)
        WHEN walk.last = 'key' THEN IF(token = ':', ':', NULL)
        WHEN walk.last != ':' AND {innermost_bracket} = '{{' THEN IF(startswith(token, '"') AND token != '"', 'key', NULL)
        WHEN token IN ('{{', '[') THEN token
        WHEN length(token) > 1 OR token BETWEEN '0' AND '9' THEN 'value' END"""
    bracket_stack = """CASE WHEN token IN ('{', '[') THEN token || walk.open
        WHEN token IN ('}', ']') THEN substring(walk.open, 2) ELSE walk.open END"""
    starts_value = "(walk.open = '{' AND token = ':' AND walk.last = 'key')"
    ends_value = "(walk.open = '{' AND token IN (',', '}'))"
    target_keys = f"array({', '.join(map(quote, keys))})"
    updated_spans = "transform(walk.spans, (span, key) -> IF(key + 1 = walk.key, array(walk.start, walk.seen), span))"
    values_expr = f"""aggregate(
        tokens,
        struct('' AS open, ':' AS last, 0 AS seen, 0L AS key, 0 AS start,
               array_repeat(array(0, 0), {len(keys)}) AS spans),
        (walk, token) -> IF(walk.last IS NULL, walk, struct(
            {bracket_stack} AS open, {token_type} AS last, walk.seen + 1 AS seen,
            IF({starts_value}, array_position({target_keys}, {_unescape("tokens[walk.seen - 1]")}), walk.key) AS key,
            IF({starts_value}, walk.seen + 1, walk.start) AS start,
            IF({ends_value}, {updated_spans}, walk.spans) AS spans)),
        walk -> IF(walk.last = 'value' AND walk.open = '',
            transform(walk.spans, span -> array_join(slice(tokens, span[0] + 1, span[1] - span[0]), '')), NULL))"""
    return let(values_expr, tokens=f"regexp_extract_all({raw}, {quote(_TOKEN)}, 0)")
