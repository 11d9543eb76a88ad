"""Test timestamp parsing and record validation. The malformed records are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventsieve.functions.iso8601 import parse_timestamp
from eventsieve.operators.validation import validate_records, skipped_records
from eventsieve.plans import records as plans
from eventsieve.sources.scratch import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, make_json_record, rows

VALID_TIMESTAMPS = [
    *(
        "2025-03-04T05:06:07Z",
        "2025-03-09 02:30:00",
        "2025-03-04",
        "2025-03-04T05",
        "2025-03-04T05:06Z",
        "20250304",
    ),
    *(
        "2025-03-04T05:06:07+0530",
        "2025-03-04T05:06:07-05",
        "2025-03-04T05:06:07+19:00",
        "2025-03-04T05:06:07+01:02:03",
    ),
    *(
        "2025-03-04T05:06:07.123456789Z",
        "2025-03-04T05:06:07,5",
        "20250304T050607Z",
        "2025-03-04_05:06:07",
    ),
    *(
        "2025-W10-2",
        "2025W102T0506",
        "2025-W10",
        "2020-W53-7",
        "2025-W01-1",
        "2025-03-04+02:00",
        "2024-02-29",
    ),
    *(
        "0001-01-01",
        "1000-01-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
        "9999-12-31T23:59:59.999999",
    ),
]
INVALID_TIMESTAMPS = [
    *(
        "2025",
        "2025-03",
        "2025-3-4",
        "2025-0304",
        "0000-01-01",
        "05:06:07",
        "2025-02-29",
        "2025-W53",
        "2025-W00",
        "2025-W10-8",
    ),
    *(
        "2025-03-04T",
        "2025-03-04T24:00:00Z",
        "2025-03-04T23:59:60Z",
        "2025-03-04T05:0607",
        "2025-03-04T05:06.5",
    ),
    *(
        "2025-03-04T05:06:07z",
        "2025-03-04T05:06:07 UTC",
        "2025-03-04T05:06:07+24:00",
        "2025-03-04T05:06:07+01:60",
    ),
    *(
        "2025-03-04T05:06:07+01:00Z",
        "2025-03-04T05:06:07.",
        "٢٠٢٥-03-04",
        "0001-01-01T00:00+01",
        "9999-12-31T23:00-02",
        "",
    ),
]
EVENT_TIME = datetime(2025, 3, 4, 5, 6, 7)
RECORD_CASES = {
    make_json_record(): (7, EVENT_TIME, "view"),
    make_json_record(user='"7"'): (7, EVENT_TIME, "view"),
    make_json_record(user='" +007\\u00a0"'): (7, EVENT_TIME, "view"),
    make_json_record(user="-7.9"): (-7, EVENT_TIME, "view"),
    make_json_record(user="7e2"): (700, EVENT_TIME, "view"),
    make_json_record(user="true"): (1, EVENT_TIME, "view"),
    make_json_record(user="-9223372036854775808"): (-(2**63), EVENT_TIME, "view"),
    make_json_record(user="9223372036854775807.5"): (2**63 - 1, EVENT_TIME, "view"),
    make_json_record(extra=',"user_id":8'): (8, EVENT_TIME, "view"),
    make_json_record(extra=',"user\\u005fid":9'): (9, EVENT_TIME, "view"),
    make_json_record(extra=',"a":{"user_id":1,"user_id":2}'): (7, EVENT_TIME, "view"),
    make_json_record(time='"\\t2025-03-04T07:06:07+02:00\\n"'): (7, EVENT_TIME, "view"),
    **{
        make_json_record(kind=raw): (7, EVENT_TIME, text)
        for raw, text in {
            "null": "None",
            "false": "False",
            '""': "",
            '" \\u00e9"': " é",
        }.items()
    },
    **{
        make_json_record(kind=raw): (7, EVENT_TIME, raw.replace(" ", ""))
        for raw in ("404", "1.0", "12345678.5", "1" * 45, '{"z": 1, "a": [2.5]}')
    },
    **{
        make_json_record(user=raw): "invalid user_id"
        for raw in (
            "null",
            '"abc"',
            '"7.9"',
            '"1_0"',
            '""',
            "[1]",
            "9223372036854775808",
            "1e19",
        )
    },
    **{
        make_json_record(extra=raw): "json_decode_error"
        for raw in (
            ",",
            ",'a':1",
            ',"a":NaN',
            ',"a":01',
            ',"a":"\\q"',
            ',"a":"\t"',
            ',"a":[1,]',
        )
    },
    make_json_record(kind='[{"é":"ü","è":2}]'): (7, EVENT_TIME, '[{"é":"ü","è":2}]'),
    make_json_record(user="1.23456789012345678e17"): (
        123456789012345678,
        EVENT_TIME,
        "view",
    ),
    make_json_record(user="9.223372036854775807e18"): (2**63 - 1, EVENT_TIME, "view"),
    make_json_record(user="-0.0079E+3"): (-7, EVENT_TIME, "view"),
    **{
        make_json_record(user=raw): (0, EVENT_TIME, "view")
        for raw in ("0." + "9" * 45, "0e99999999999", "5e-99999999999", "-0.5")
    },
    **{
        make_json_record(kind=raw): (7, EVENT_TIME, raw)
        for raw in ("1e999", "0.0001", "[0.0001]", "[12345678.5]", '["a b"]')
    },
    make_json_record(kind='"\\ud800"'): (7, EVENT_TIME, "\ufffd"),
    make_json_record(kind='"?\\udc00\\\\ud801\\ud83d\\ude00\\ud801"'): (
        7,
        EVENT_TIME,
        "?\ufffd\\ud801\U0001f600\ufffd",
    ),
    make_json_record(kind='["\\u00e9\\n"]'): (7, EVENT_TIME, '["é\\n"]'),
    "{}": "missing_key_or_bad_schema: 'user_id'",
    make_json_record().replace(
        "user_id", "USER_ID"
    ): "missing_key_or_bad_schema: 'user_id'",
    '{"user_id":null}': "missing_key_or_bad_schema: 'event_time'",
    '{"user_id":1,"event_time":"bad"}': "missing_key_or_bad_schema: 'event_type'",
    make_json_record(time="null"): "event_time not a string",
    make_json_record(time="20250304"): "event_time not a string",
    make_json_record(extra=',"event_time":null'): "event_time not a string",
    make_json_record(time='"\\t\\u2003"'): "event_time empty",
    make_json_record(user="null", time='"2025-13-04T05:06:07Z"'): "invalid ISO-8601",
}


def create_raw_df(spark, values):
    return create_local_dataframe(
        spark, [(value,) for value in values], "raw STRING"
    ).repartition(2)


def parse_times(spark, values) -> dict:
    return dict(
        rows(
            create_raw_df(spark, values).selectExpr(
                "raw", f"{parse_timestamp('raw')} AS instant"
            )
        )
    )


def run_validation(spark, values) -> dict:
    validated_df = validate_records(create_raw_df(spark, values)).select(
        "raw", "reason", "user_id", "event_time", "event_type"
    )
    return {raw: reason or tuple(event) for raw, reason, *event in rows(validated_df)}


def expected_validation_results(values) -> dict:
    return {
        record.raw: record.reason or record.event
        for record in map(brute_force.Record, values)
    }


def mutate_text(rng: random.Random, text: str, alphabet: str) -> str:
    position = rng.randrange(len(text))
    return (
        text[:position]
        + rng.choice(["", *alphabet])
        + text[position + rng.randrange(2) :]
    )


def test_valid_timestamps_match_standard_library(spark):
    def to_naive_utc(ts):
        return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts

    assert parse_times(spark, VALID_TIMESTAMPS) == {
        text: to_naive_utc(datetime.fromisoformat(text)) for text in VALID_TIMESTAMPS
    }


def test_invalid_timestamps_parse_to_null(spark):
    assert parse_times(spark, INVALID_TIMESTAMPS) == dict.fromkeys(INVALID_TIMESTAMPS)


def test_fuzzed_timestamps_match_reference(spark):
    rng = random.Random(0)
    mutated = {
        mutate_text(rng, rng.choice(VALID_TIMESTAMPS), "0123569-+:.,TWZ \n")
        for _ in range(20_000)
    }
    assert parse_times(spark, mutated) == {
        text: brute_force.parse_time(text) for text in mutated
    }


def test_type_coercion_and_validation_order(spark):
    assert run_validation(spark, RECORD_CASES) == RECORD_CASES


def test_record_size_and_whitespace_do_not_affect_validation(spark):
    extra_fields = [
        ("a", "1" * 1001),
        ("k" * 60_000, "1"),
        ("a", '"' + "x" * 21_000_000 + '"'),
    ]
    extra_fields += [("a", "[" * 1001 + "]" * 1001)]
    records = [
        make_json_record(extra=f',"{key}"{space}:{value}')
        for key, value in extra_fields
        for space in ("", " ")
    ]
    assert list(run_validation(spark, records).values()) == [
        (7, EVENT_TIME, "view")
    ] * len(records)


def test_fuzzed_nested_records_match_reference(spark):
    """Records nested too deeply for the regex, or with an escape sequence in a key, are parsed token by token."""
    rng = random.Random(0)
    extra_fields = [
        ',"a":[[{"b":[{"user_id":[1, 2.5e3,null]},{}]},[]], "x"]',
        ',"event\\u005ftype" : [{"k":-1}, true]',
    ]
    mutated = {
        raw
        for _ in range(8000)
        for raw in brute_force.split(
            mutate_text(
                rng,
                make_json_record(extra=rng.choice(extra_fields)),
                '{}[]",:\\ \t01.-x',
            )
        )
    }
    assert run_validation(spark, mutated) == expected_validation_results(mutated)


def test_fuzzed_records_match_reference(spark):
    """Most of these inputs are one character away from matching the fast path for simple records."""
    rng = random.Random(0)
    extra_fields = [
        "",
        ', "page": "/a\\"\\u00e9"',
        ',"n":-10.5,"ok":true',
        ',"d":{"m":"x","s":{"w":3}}',
        ',"f":["a", "b"],"g":[],"h":{}',
    ]
    valid_records = [
        make_json_record(user=user_id, extra=extra)
        for extra in extra_fields
        for user_id in ("70", '"70"')
    ]
    members = [
        '"user_id":7',
        '"user_id":"8"',
        '"event_time":"2025-03-04T05:06:07Z"',
        '"event_type":""',
        '"a":1',
    ]
    members += [
        '"user_id":null',
        '"event_time":"2025-03-05 05:06:07"',
        '"event_time":"no"',
        '"event_type":"b"',
    ]
    generated = {
        "{" + ",".join(rng.choices(members, k=rng.randrange(7))) + "}"
        for _ in range(5000)
    }
    mutated = {
        raw
        for _ in range(30_000)
        for raw in brute_force.split(
            mutate_text(rng, rng.choice(valid_records), '{}[]",:\\ \t01.-x')
        )
    }
    assert run_validation(spark, mutated | generated) == expected_validation_results(
        mutated | generated
    )


JSON_SCALARS = st.none() | st.booleans() | st.integers(-(2**70), 2**70) | st.text()
JSON_VALUES = st.recursive(
    JSON_SCALARS | st.floats(),
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=5,
)
TIMEZONES = st.none() | st.integers(-86_399, 86_399).map(
    lambda seconds: timezone(timedelta(seconds=seconds))
)
ISO_TIMESTAMPS = st.datetimes(timezones=TIMEZONES).map(datetime.isoformat)
EVENT_OBJECTS = st.fixed_dictionaries(
    {
        "user_id": st.integers(1, 999) | JSON_VALUES,
        "event_time": ISO_TIMESTAMPS,
        "event_type": JSON_SCALARS,
    },
    optional={"extra": JSON_VALUES},
)
SERIALIZED_EVENTS = st.builds(
    json.dumps,
    EVENT_OBJECTS,
    ensure_ascii=st.booleans(),
    sort_keys=st.booleans(),
    indent=st.none() | st.just(2),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(records=st.lists(SERIALIZED_EVENTS, min_size=60, max_size=60))
def test_arbitrary_json_values_and_formatting_match_reference(spark, records):
    assert run_validation(spark, records) == expected_validation_results(records)


def test_skipped_records_include_truncated_raw_text_or_field_values(spark):
    malformed = '{"a":"' + "\U0001f44d" * 400
    skipped_df = skipped_records(
        validate_records(
            create_raw_df(spark, [malformed, make_json_record("true", '" "', "null")])
        )
    )
    assert_same_rows(
        skipped_df,
        [
            ("json_decode_error", malformed[:300], None, None, None),
            ("event_time empty", None, "True", " ", None),
        ],
    )


def test_classify_records(spark, data_dir):
    expected = [
        (r.source, r.record_no, r.reason) for r in brute_force.line_records(data_dir)
    ]
    assert_same_rows(plans.classify_records(spark, data_dir), expected)


def test_parse_event_times(spark, data_dir):
    string_time_records = [
        r for r in brute_force.line_records(data_dir) if isinstance(r.sent_time, str)
    ]
    expected = [
        (r.source, r.record_no, r.sent_time, r.time, r.time_fault)
        for r in string_time_records
    ]
    assert_same_rows(plans.parse_event_times(spark, data_dir), expected)


def test_typed_events(spark, data_dir):
    expected = [
        (r.index, *r.event)
        for r in brute_force.valid(brute_force.line_records(data_dir))
    ]
    assert_same_rows(plans.typed_events(spark, data_dir), expected)


def test_duplicate_json_keys_are_accepted_on_both_sides_of_self_join(spark):
    validated_df = validate_records(
        create_raw_df(spark, [make_json_record(extra=',"user_id":8')])
    ).select("raw", "user_id")
    assert [
        row[1:]
        for row in rows(validated_df.join(validated_df.toDF("raw", "again"), "raw"))
    ] == [(8, 8)]
