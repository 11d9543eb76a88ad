"""A pure Python reference implementation of the cleaning rules, working one character and one record at a time."""

import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache

from tests.support import read_table

REQUIRED_FIELDS = ("user_id", "event_time", "event_type")
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def split(text: str) -> list[str]:
    records = []
    current = []
    depth = 0
    in_string = False
    escaped = False
    for character in text:
        if not current and character != "{":
            continue
        current.append(character)
        if escaped:
            escaped = False
        elif in_string:
            escaped = character == "\\"
            in_string = character != '"'
        else:
            in_string = character == '"'
            depth += {"{": 1, "}": -1}.get(character, 0)
        if not depth:
            records.append("".join(current))
            current = []
    return [*records, "".join(current)] if current else records


def _parse_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"(?a)\d{4}(-\d\d-\d\d|\d{4}|-W\d\d(-\d)?|W\d\d\d?)", text)
            else None
        )
    except ValueError:
        return None


def _parse_duration(text: str, allow_fraction: bool) -> timedelta | None:
    fraction_pattern = r"([.,][0-9]+)?" if allow_fraction else ""
    if not any(
        re.fullmatch(
            rf"[0-9]{{2}}({separator}[0-9]{{2}}({separator}[0-9]{{2}}{fraction_pattern})?)?",
            text,
        )
        for separator in (":", "")
    ):
        return None
    digits = text.replace(":", "").ljust(6, "0")
    hours = int(digits[:2])
    minutes = int(digits[2:4])
    seconds = int(digits[4:6])
    micros = int(digits[7:13].ljust(6, "0"))
    in_range = hours < 24 and minutes < 60 and seconds < 60
    return (
        timedelta(hours=hours, minutes=minutes, seconds=seconds, microseconds=micros)
        if in_range
        else None
    )


def parse_time(text: str) -> datetime | None:
    text = re.sub(r"Z\Z", "+00:00", text.strip(WHITE_SPACE))
    for length in (7, 8, 10):
        if len(text) < length or not (day := _parse_date(text[:length])):
            continue
        time_text, *zone = re.split(
            r"([+-])", text[length + 1 :] if len(text) > length else "00", maxsplit=1
        )
        since_midnight = _parse_duration(time_text, True)
        offset = _parse_duration(zone[1] if zone else "00", False)
        if since_midnight is not None and offset is not None:
            try:
                return datetime(day.year, day.month, day.day) + (
                    since_midnight - (-offset if "-" in zone else offset)
                )
            except OverflowError:
                return None
    return None


class JsonNumber(Decimal):
    """A JSON number with a fraction or an exponent, preserving both its exact value and its original text."""

    def __init__(self, text: str):
        self.text = text


def as_json(value) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(as_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{as_json(key)}:{as_json(item)}" for key, item in value.items())
            + "}"
        )
    return (
        value.text
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value) -> str:
    text = as_json(value) if isinstance(value, list | dict | JsonNumber) else str(value)
    return re.sub("[\ud800-\udfff]", "\ufffd", text)


def parse_user_id(value) -> int | None:
    if isinstance(value, str):
        value = value.strip(WHITE_SPACE)
        value = int(value) if re.fullmatch(r"[+-]?[0-9]+", value) else None
    return (
        int(value)
        if isinstance(value, int | JsonNumber) and -(2**63) - 1 < value < 2**63
        else None
    )


@dataclass
class Record:
    raw: str
    source: int = 0
    record_no: int = 0
    index: int = 0
    producer: str | None = None
    received_at: datetime | None = None

    def __post_init__(self):
        try:
            self.values = json.loads(
                self.raw, parse_constant=int, parse_float=JsonNumber
            )
        except ValueError:
            self.values = None
        fields = self.values or {}
        self.sent_time = fields.get("event_time")
        self.user = parse_user_id(fields.get("user_id"))
        self.time = (
            parse_time(self.sent_time) if isinstance(self.sent_time, str) else None
        )
        self.event = (self.user, self.time, as_text(fields.get("event_type")))
        checks = [
            (self.values is None, "json_decode_error"),
            *(
                (key not in fields, f"missing_key_or_bad_schema: '{key}'")
                for key in REQUIRED_FIELDS
            ),
            (self.time is None, self.time_fault),
            (self.user is None, "invalid user_id"),
        ]
        self.reason = next((reason for failed, reason in checks if failed), None)

    @property
    def time_fault(self) -> str | None:
        if not isinstance(self.sent_time, str):
            return "event_time not a string"
        if not self.sent_time.strip(WHITE_SPACE):
            return "event_time empty"
        return None if self.time else "invalid ISO-8601"

    @property
    def evidence(self) -> tuple:
        if self.reason.startswith(("json", "missing")):
            return self.reason, self.raw[:300], None, None, None
        return (
            self.reason,
            None,
            *(
                None if self.values[key] is None else as_text(self.values[key])
                for key in REQUIRED_FIELDS
            ),
        )


def _parse_numbered_records(sources) -> list[Record]:
    records = []
    for source_id, text, *metadata in sorted(sources, key=lambda entry: entry[0]):
        for record_no, raw in enumerate(split(text), start=1):
            records.append(
                Record(raw, source_id, record_no, len(records) + 1, *metadata)
            )
    return records


@cache
def line_records(data_dir: str) -> list[Record]:
    lines = read_table(data_dir, "event_lines")
    return _parse_numbered_records(
        (line_id, text or "", producer, received_at)
        for line_id, producer, received_at, text in lines
    )


@cache
def upload_records(data_dir: str) -> list[Record]:
    uploads = read_table(data_dir, "uploads")
    return _parse_numbered_records(
        (upload_id, (payload or b"").decode(errors="replace"))
        for upload_id, _, _, payload in uploads
    )


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def valid(records) -> list[Record]:
    return [record for record in records if record.reason is None]


def skipped(records) -> list[Record]:
    return [record for record in records if record.reason is not None]


def deduplicate_events(records) -> list[Record]:
    return [
        duplicates[0]
        for duplicates in group_by(valid(records), lambda record: record.event).values()
    ]


def events(records) -> set[tuple]:
    return {record.event for record in valid(records)}


def compute_summary_counts(records) -> tuple:
    valid_count = len(valid(records))
    distinct_events = events(records)
    return (
        len(records),
        valid_count,
        len(records) - valid_count,
        valid_count - len(distinct_events),
        len({event[0] for event in distinct_events}),
    )


def sessions(records) -> list[tuple]:
    def format_time(event):
        return event[1].isoformat(timespec="seconds") + "Z"

    return sorted(
        (
            user_id,
            format_time(min(user_events)),
            format_time(max(user_events)),
            len(user_events),
        )
        for user_id, user_events in group_by(
            events(records), lambda event: event[0]
        ).items()
    )


def audit_rows(records) -> list[tuple]:
    """Return the skipped records as they would be read back from CSV, with empty strings as null."""
    return [
        (record.index, *(value or None for value in record.evidence))
        for record in skipped(records)
    ]


def rank_by_count(values) -> list[tuple]:
    """Return ``(value, count, rank)`` tuples ordered by descending count, then by value."""
    counts = sorted(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))
    return [(value, count, rank) for rank, (value, count) in enumerate(counts, start=1)]


def floor_time(timestamp: datetime, minutes: int) -> datetime:
    return timestamp.replace(
        minute=timestamp.minute // minutes * minutes, second=0, microsecond=0
    )


def sliding_skip_rate_alerts(records) -> list[tuple]:
    windows = defaultdict(list)
    for record in records:
        for minutes in (0, 15, 30, 45):
            windows[
                record.producer,
                floor_time(record.received_at, 15) - timedelta(minutes=minutes),
            ].append(record)
    counts = [
        (window, len(window_records), len(skipped(window_records)))
        for window, window_records in windows.items()
    ]
    return [
        (*window, total, skipped_count, skipped_count / total)
        for window, total, skipped_count in counts
        if total >= 5 and skipped_count * 10 > total
    ]


def from_epoch_millis(milliseconds: int) -> datetime:
    return datetime.fromtimestamp(0, UTC).replace(tzinfo=None) + timedelta(
        milliseconds=milliseconds
    )


def lowest_connected(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
