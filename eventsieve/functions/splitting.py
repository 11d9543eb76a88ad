"""Split text into records without parsing it, so that one malformed record does not fail the whole input.

A record spans from an opening brace outside any record through its matching closing brace.
Inside a record, braces in double-quoted strings are ignored. Text between records is discarded,
and an unterminated record consumes the rest of the text.
"""

from eventsieve.functions.sql import let, quote

# Java regexes do not support recursion, so the record pattern is unrolled to this object nesting depth.
MAX_REGEX_DEPTH = 12

_STRING = r'"[^"\\]*(?:\\.?[^"\\]*)*+"?'


def _record_pattern() -> str:
    """Build a regex matching one record. Beyond ``MAX_REGEX_DEPTH``, group 1 captures the rest of the text."""
    pattern = r"(\{.*)"
    for _ in range(MAX_REGEX_DEPTH):
        pattern = rf'\{{[^{{}}"]*(?:(?:{_STRING}|{pattern})[^{{}}"]*)*+\}}?'
    return f"(?s){pattern}"


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"make_valid_utf8(string({content}))"


def split_records(text: str) -> str:
    """Split ``text`` into an array of records, using the cheapest of three equivalent strategies.

    A single flat object is returned as the only record. Other text is split by regex, falling back
    to tracking brace depth when the nesting exceeds ``MAX_REGEX_DEPTH``.
    """
    pattern = quote(_record_pattern())
    last_match = "try_element_at(found, -1)"
    matches_with_fallback = f"""IF(
        regexp_extract({last_match}, {pattern}, 1) != '',
        concat(slice(found, 1, size(found) - 1), {_split_by_brace_depth(last_match)}),
        found)"""
    regex_split = let(
        matches_with_fallback, found=f"regexp_extract_all({text}, {pattern}, 0)"
    )
    return f"IF({_is_flat_object(text)}, array({text}), {regex_split})"


def text_between_records(text: str) -> str:
    """Replace each record in ``text`` with a closing brace."""
    return f"IF({_is_flat_object(text)}, '}}', regexp_replace({text}, {quote(_record_pattern())}, '}}'))"


def _is_flat_object(text: str) -> str:
    return f"(startswith({text}, '{{') AND instr({text}, '}}') = octet_length({text}))"


def _split_by_brace_depth(text: str) -> str:
    """Split ``text`` by scanning its tokens and tracking brace depth to find each record's byte range."""
    token_pattern = quote(r'[{}"\\]|[^{}"\\]+')
    is_closing_brace = "token = '}' AND NOT scan.quoted"
    byte_ranges = f"""aggregate(
        regexp_extract_all({text}, {token_pattern}, 0),
        struct(0 AS seen, 0 AS start, 0 AS depth, false AS quoted, false AS escaped,
               cast(array() AS ARRAY<ARRAY<INT>>) AS ranges),
        (scan, token) -> struct(
            scan.seen + octet_length(token) AS seen,
            IF(scan.depth = 0, scan.seen, scan.start) AS start,
            greatest(scan.depth + int(token = '{{' AND NOT scan.quoted) - int({is_closing_brace}), 0) AS depth,
            scan.quoted != (token = '"' AND scan.depth > 0 AND NOT scan.escaped) AS quoted,
            token = '\\\\' AND scan.quoted AND NOT scan.escaped AS escaped,
            IF({is_closing_brace} AND scan.depth = 1,
               concat(scan.ranges, array(array(scan.start, scan.seen + 1))), scan.ranges) AS ranges),
        scan -> IF(scan.depth > 0, concat(scan.ranges, array(array(scan.start, scan.seen))), scan.ranges))"""
    records = f"transform({byte_ranges}, span -> string(substring(bytes, span[0] + 1, span[1] - span[0])))"
    return let(records, bytes=f"binary({text})")
