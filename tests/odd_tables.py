"""Small synthetic input tables covering ties, boundary values, nulls and malformed records."""

import random
from datetime import timedelta
from pathlib import Path

from tests.support import time_at, make_json_record, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)
EVENT_TYPES = (
    ["view"] * 6
    + ["click"] * 5
    + ["purchase"] * 3
    + ["login", "View", "", "a.b", "caf\u00e9", "cafe\u0301", "\uff5e", "\U0001f44d"]
)
USER_IDS = [1, 1, 1, 2, 10, 0, -5, 2**40, 2**63 - 1]


def _boundary_offsets(*thresholds: timedelta) -> list[timedelta]:
    return [
        threshold + step * ONE_MICROSECOND
        for threshold in thresholds
        for step in (-1, 0, 0, 1)
    ]


def event_log() -> list[tuple]:
    """Generate events with gaps and arrival lags at, just below and just above every job threshold."""
    rng = random.Random(1)
    gaps = [timedelta(0)] * 5 + _boundary_offsets(
        *(timedelta(seconds=seconds) for seconds in (1, 1, 60, 300, 600, 1800, 1800))
    )
    lags = [timedelta(seconds=2)] * 16 + _boundary_offsets(
        *(timedelta(minutes=minutes) for minutes in (0, 60, -60, 65, 1440, -1440))
    )
    events = []
    for user_id in USER_IDS:
        for day in rng.sample([0, 1, 2, 3, 5, 6, 7, 8, 22, 27, 28, 29, 60], 6):
            event_time = time_at(days=day, hours=23)
            for _ in range(rng.choice([1, 2, 9, 15])):
                event_time += rng.choice(gaps)
                events.append((user_id, event_time, rng.choice(EVENT_TYPES)))
    # A burst spanning a time slice boundary and midnight, and a session that lasts for hours.
    events += [
        (2, time_at(days=10, seconds=step / 2 - 40), "click") for step in range(200)
    ]
    events += [
        (1, time_at(days=11, minutes=7 * step), rng.choice(EVENT_TYPES))
        for step in range(150)
    ]
    # A click exactly a day before a purchase, and a user who is inactive for more than four weeks.
    events += [
        (3, time_at(), "click"),
        (3, time_at(days=1), "purchase"),
        (3, time_at(days=1) + ONE_MICROSECOND, "purchase"),
        (3, time_at(days=40), "view"),
    ]
    # Identical daily activity links users 20 to 22 transitively; 23 has a superset of one day, and 24 and 25 share too few events.
    for user_ids, day, event_count in (
        ((21, 22), 4, 5),
        ((20, 21), 5, 6),
        ((23,), 5, 7),
        ((24, 25), 6, 4),
    ):
        events += [
            (user_id, time_at(days=day, minutes=step), "view")
            for user_id in user_ids
            for step in range(event_count)
        ]
    # Many low-activity users, so the high-activity users become outliers one after another.
    events += [(1000 + i, time_at(days=i % 9, hours=5), "view") for i in range(60)]
    events += [
        (None, time_at(), "view"),
        (99, None, "view"),
        (98, time_at(days=90), None),
        (None, None, None),
    ]

    received_events = [
        (*event, (event[1] or time_at()) + rng.choice(lags))
        for event in events + rng.choices(events, k=150)
    ]
    received_events += [
        (*event, time_at(days=rng.choice([7, 29])))
        for event in rng.choices(events, k=20)
    ]
    rng.shuffle(received_events)
    log_rows = [(i * i - 500, *row) for i, row in enumerate(received_events)]
    return log_rows + rng.choices(log_rows, k=30)


def generate_records(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    user_ids = ["7"] * 6 + [
        '"7"',
        "7.9",
        "10",
        "2",
        "true",
        '" +2 "',
        "-3",
        "9223372036854775807",
        "null",
        '"guest"',
    ]
    event_types = ['"view"'] * 6 + [
        '"View"',
        '""',
        '"a,\\"b\\""',
        '" {x} "',
        '"\\u00e9\\n"',
        "null",
        "3",
        '["view"]',
    ]
    invalid_timestamps = [
        "null",
        '""',
        '" "',
        '"soon"',
        '"2025-02-30"',
        '{"s": 1}',
        "1741064400",
        '"1741064400000"',
        "174106440",
        '"a\\r\\nb"',
    ]
    invalid_timestamps += [
        '"04/03/2025 05:10:00"',
        '"04/03/2025 07:07:07"',
        '"31/02/2025 05:10:00"',
        '" 1741064400"',
        "1741064400.0",
    ]
    records = []
    for _ in range(count):
        minute = rng.randrange(0, 60, 10)
        event_time = rng.choice(
            [
                f'"2025-03-04T05:{minute:02}:00Z"',
                f'"2025-03-04T07:{minute:02}+02:00"',
                f'"20250305T00{minute:02}00.5"',
            ]
        )
        event_time = (
            rng.choice(invalid_timestamps) if rng.random() < 0.15 else event_time
        )
        extra = rng.choice(
            [""] * 6
            + [
                ',"user_id":8',
                ',"build":1',
                ',"build":"1.0"',
                ',"a.é":{"c":null,"c":[],"é":1,"è":2},"a.\\u00e8":1,"a.è":null',
                ",",
                ',"x":NaN',
            ]
        )
        record = make_json_record(
            rng.choice(user_ids), event_time, rng.choice(event_types), extra
        )
        records.append(
            record.replace(rng.choice(["user_id", "event_time", "event_type"]), "other")
            if rng.random() < 0.05
            else record
        )
    return records


def event_lines() -> list[tuple]:
    rng = random.Random(2)
    templates = ["%s"] * 8 + [
        "\ufeff%s\r",
        '} "junk %s,',
        "[%s, {}]",
        '{"events":[%s]}',
    ]
    texts = [rng.choice(templates) % text for text in generate_records(400, seed=3)]
    texts += (
        [text[:-9] for text in texts[:8]]
        + [text[5:] for text in texts[:8]]
        + [None, "", "  ", "junk"]
    )
    texts += [
        make_json_record("56", f'"{event_time}"')
        for event_time in ("0001-01-01", "1582-10-10T01", "9999-12-31T23:59:59.999999")
    ]
    texts += [
        make_json_record(user="55", time='"never"'),
        '{"note":"' + "\U0001f44d" * 400,
    ]
    rng.shuffle(texts)
    gaps = (
        [timedelta(0)] * 50
        + [timedelta(minutes=15)] * 4
        + _boundary_offsets(timedelta(hours=2))
    )
    lines, received_at = [], time_at(days=1)
    for i, text in enumerate(texts):
        received_at += rng.choice(gaps)
        lines.append(
            (
                i * 3 - 100,
                rng.choice(["web", "web", "Web", "", None]),
                received_at,
                text,
            )
        )
    lines += [
        (5000, "broken", received_at, "{"),
        (5001, None, received_at + timedelta(hours=2), None),
    ]
    rng.shuffle(lines)
    return lines


def make_uploads() -> list[tuple]:
    records = generate_records(150, seed=4)
    linking_records = [make_json_record(user=str(100 + i)) for i in range(8)]
    payloads = [
        None,
        b"",
        b"no records here",
        b"no records here",
        "\n".join(records[:40]).encode(),
        (
            "\ufeff[\r\n"
            + ",\r\n".join(
                record.replace(',"', ',\r\n  "') for record in records[30:80]
            )
            + "\r\n]"
        ).encode(),
        "".join(records[80:120]).encode()[:-7],
        "\n".join([records[120], records[121][:-1], *records[122:]]).encode(),
        make_json_record(user="60", kind='"bad byte"')
        .encode()
        .replace(b" ", b"\xff\xed\xa0\x80"),
        "\n".join(records[:40]).encode(),
        *(
            "\n".join(linking_records[i : i + 2]).encode()
            for i in (3, 0, 5, 1, 6, 2, 4)
        ),
    ]
    uploads = [
        (i * 7 - 20, ("events.json", None)[i % 2], time_at(hours=i), payload)
        for i, payload in enumerate(payloads)
    ]
    return uploads[::-1]


def stored_sessions() -> list[tuple]:
    early = "2025-01-01T00:00:00Z"
    late = "2026-01-01T00:00:00Z"
    invalid_timestamps = [
        None,
        "",
        "2025-02-30T00:00:00Z",
        "2025-01-01T23:59:60Z",
        "2025-01-01T24:00:00Z",
        early + "\n",
        early[:-1],
        "0000" + early[4:],
    ]
    return [
        *(
            (1, early, early, 3),
            (2, early, late, 1),
            (500, early, late, 9),
            (10, late, early, 2),
            (0, early, late, 0),
            (3, early, late, None),
        ),
        *(
            (600 + i, timestamp, late, 1)
            for i, timestamp in enumerate(invalid_timestamps)
        ),
        *(
            (20 + i, early, timestamp, 1)
            for i, timestamp in enumerate(invalid_timestamps)
        ),
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    return write_tables(
        output_dir,
        event_log=event_log(),
        event_lines=event_lines(),
        uploads=make_uploads(),
        stored_sessions=stored_sessions(),
        user_reviews=[
            (1, 1, time_at(days=35), True),
            (2, 1, time_at(days=35), False),
            (3, 1, time_at(days=38), None),
            (4, 2, time_at(days=37), True),
            (5, 777, time_at(), True),
        ],
        allowed_event_types=[
            ("view", None),
            ("view", "again"),
            (None, "unnamed"),
            ("caf\u00e9", None),
            ("refund", None),
        ],
    )
