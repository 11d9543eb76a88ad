"""Tests for splitting text and files into records. The malformed inputs are synthetic."""

import bz2
import gzip
import random
from functools import partial

import pytest

from eventsieve.functions.splitting import MAX_REGEX_DEPTH, decode_utf8, split_records
from eventsieve.operators.validation import (
    validate_records,
    skipped_records,
    valid_events,
)
from eventsieve.plans import records as plans
from eventsieve.session import settings
from eventsieve.sources import sequential_files
from eventsieve.sources.files import (
    LARGE_FILE_BYTES,
    read_json_lines,
    read_json_objects,
)
from eventsieve.sources.scratch import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, make_json_record, rows

DEEPLY_NESTED_JSON = (
    '{"a":' * (MAX_REGEX_DEPTH + 5) + '"}é"' + "}" * (MAX_REGEX_DEPTH + 5)
)
CASES = {
    "{1}\n{2}\r\n\n{3}": ["{1}", "{2}", "{3}"],
    '\ufeff[{1},{"x":},{3}]': ["{1}", '{"x":}', "{3}"],
    '{"events":[{1},{2}]}': ['{"events":[{1},{2}]}'],
    '{"a":"}"}{"b":"{"}': ['{"a":"}"}', '{"b":"{"}'],
    r'{"a":"\"}"} {"b":"\\"}{3}': [r'{"a":"\"}"}', r'{"b":"\\"}', "{3}"],
    '} "junk {1} "more }': ["{1}"],
    "{1}\n{2\n{3}\n": ["{1}", "{2\n{3}\n"],
    '{"open\n}{2}': ['{"open\n}{2}'],
    "[]": [],
    "": [],
    f"{{1}} {DEEPLY_NESTED_JSON} {{é}} {{": ["{1}", DEEPLY_NESTED_JSON, "{é}", "{"],
}


def generate_random_text(rng: random.Random, length: int, braces: str = "{{}}") -> str:
    return "".join(rng.choices(braces + '"\\aé\n ', k=length))


def split_in_spark(spark, texts) -> dict:
    df = create_local_dataframe(
        spark, [(text,) for text in texts], "text STRING"
    ).repartition(2)
    return dict(rows(df.selectExpr("text", f"{split_records('text')} AS records")))


def test_splits_varied_layouts_and_malformed_input(spark):
    assert split_in_spark(spark, CASES) == CASES


def test_split_matches_brute_force_on_random_text(spark):
    rng = random.Random(0)
    texts = [generate_random_text(rng, rng.randrange(30)) for _ in range(3000)]
    texts += [
        "{" * rng.randrange(2 * MAX_REGEX_DEPTH)
        + generate_random_text(rng, 150, "{}}}}}")
        for _ in range(1000)
    ]
    assert split_in_spark(spark, texts) == {
        text: brute_force.split(text) for text in texts
    }


def test_long_and_deeply_nested_records_stay_intact(spark):
    records = [
        '{"a":"' + '\\"x' * 200_000 + '"}',
        "{" + '"k":{},' * 100_000 + "}",
        "{" * 5000 + "}" * 5000,
        "{}",
    ]
    assert split_in_spark(spark, [" ".join(records)]) == {" ".join(records): records}


def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark):
    rng = random.Random(0)
    payloads = [
        bytes(rng.choices(b"A\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff", k=5))
        for _ in range(2000)
    ]
    decoded_df = create_local_dataframe(
        spark, [(payload,) for payload in payloads], "payload BINARY"
    ).selectExpr(decode_utf8("payload"))
    assert rows(decoded_df) == [
        (payload.decode(errors="replace"),) for payload in payloads
    ]


@pytest.mark.parametrize(
    "split_bytes, batch_rows", [(700, 3), (100_000, 1), (100_000, 10_000)]
)
def test_records_are_independent_of_split_and_batch_size(
    spark, tmp_path, split_bytes, batch_rows
):
    rng = random.Random(split_bytes)
    texts = [
        *CASES,
        "\ufeff{1}{",
        "{1}{",
        "{{",
        '\ufeff{"a{',
        *(generate_random_text(rng, 900, "{{}}}") for _ in range(8)),
    ]
    contents = [text.encode() for text in texts] + [b'{"a":"\xe2\x82"}\xf0{\xff}']
    for index, content in enumerate(contents):
        (tmp_path / f"file {index:02}.json").write_bytes(content)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    with settings(spark, split_conf):
        actual = sorted(
            rows(read_json_objects(spark, str(tmp_path), large_file_bytes=1))
        )
    expected = [
        (f"{index:02}.json", raw)
        for index, content in enumerate(contents)
        for raw in brute_force.split(content.decode(errors="replace"))
    ]
    assert [(path[-7:], raw) for path, _, _, raw in actual] == expected


@pytest.mark.parametrize("large_file_bytes", [1, LARGE_FILE_BYTES])
def test_long_record_stays_intact_and_unterminated_record_is_skipped(
    spark, tmp_path, large_file_bytes
):
    long_record = make_json_record("9", extra=',"items":[' + '{"a":1},' * 3000 + "{}]")
    text = "\n".join(
        [
            make_json_record(),
            long_record,
            make_json_record()[:-1],
            *[make_json_record("8")] * 500,
        ]
    )
    (tmp_path / "events.json").write_text(text)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        validated_df = validate_records(
            read_json_objects(spark, str(tmp_path), large_file_bytes)
        )
    expected = [brute_force.Record(raw) for raw in brute_force.split(text)]
    assert_same_rows(
        valid_events(validated_df, "raw"), [(r.raw, *r.event) for r in expected[:2]]
    )
    assert_same_rows(
        skipped_records(validated_df),
        [r.evidence for r in brute_force.skipped(expected)],
    )
    if large_file_bytes == 1:
        assert len(validated_df.filter("reason IS NOT NULL").first().raw) < 3000


@pytest.mark.parametrize(
    "read",
    [
        read_json_objects,
        partial(read_json_objects, large_file_bytes=1),
        read_json_lines,
    ],
)
def test_reads_compressed_and_hidden_files_but_skips_metadata_files(
    spark, tmp_path, monkeypatch, read
):
    monkeypatch.setattr(sequential_files, "_CHUNK_BYTES", 7)
    names = [
        "e.json",
        "_e.json",
        ".e [1].json",
        "a/_b/c.json",
        "a/e.json.gz",
        "_e.json.gz",
        "e.json.bz2",
    ]
    for name in [*names, "_SUCCESS", "a/.gone.crc", "_temporary/0/_part"]:
        content = f'{{"name":"{name}"}}\n{{"a":{{"b":"{{"}}}}\r{{'.encode()
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            {".gz": gzip.compress, ".bz2": bz2.compress}.get(path.suffix, bytes)(
                content
            )
        )
    expected = [
        raw
        for name in sorted(names)
        for raw in (f'{{"name":"{name}"}}', '{"a":{"b":"{"}}', "{")
    ]
    assert [row[-1] for row in sorted(rows(read(spark, str(tmp_path))))] == expected
    assert read(spark, str(tmp_path / "_e.json")).count() == 3


def test_malformed_line_does_not_affect_next_line(spark, tmp_path):
    (tmp_path / "feed.jsonl").write_bytes(b'{1}\n{"open\n{2}{3}\r{\xff}\r\n\n')
    actual = sorted(rows(read_json_lines(spark, str(tmp_path))))
    assert [row[-1] for row in actual] == ["{1}", '{"open', "{2}", "{3}", "{\ufffd}"]


@pytest.mark.parametrize(
    "query, expected",
    [
        (plans.extract_records, brute_force.upload_records),
        (plans.number_line_records, brute_force.line_records),
    ],
)
def test_records_are_numbered_without_gaps(spark, data_dir, query, expected):
    assert_same_rows(
        query(spark, data_dir),
        [(r.source, r.record_no, r.index, r.raw) for r in expected(data_dir)],
    )
