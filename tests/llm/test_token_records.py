"""Test writing token IDs to record files and reading them back."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from eventsieve.llm import queries, token_records
from eventsieve.llm.token_records import read_token_records, write_token_records
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_documents,
)


def encode_documents(tokenizer_file, rows, eos_token_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    sequences = [
        tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [eos_token_id]
        for row in rows
    ]
    return [
        (row[0], len(token_ids), np.array(token_ids, "<u4").tobytes())
        for row, token_ids in zip(rows, sequences, strict=True)
    ]


@pytest.fixture
def written(spark, tokenizer_dir, tmp_path):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 10)) for doc_id in range(200)]
    )
    write_token_records(
        docs_df, str(tmp_path / "some ids"), f"{tokenizer_dir}/word_bpe_49k.json", 2
    )
    return tmp_path / "some ids"


def test_token_records_query_matches_tokenizer_output(spark, corpus_dir, tokenizer_dir):
    expected = encode_documents(
        f"{tokenizer_dir}/word_bpe_49k.json", read_documents(corpus_dir), 2
    )
    actual = sorted(
        queries.token_records(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    assert to_multiset(
        (r.doc_id, r.n_tokens, r.ids_crc32) for r in actual
    ) == to_multiset((*e[:2], zlib.crc32(e[2])) for e in expected)
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in actual]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [("byte_bpe_50k", False, 70_000), ("word_bpe_49k", True, 0)],
)
def test_round_trip_with_large_token_ids_and_full_word_cache(
    spark, tokenizer_dir, tmp_path, monkeypatch, name, by_word, end_id
):
    monkeypatch.setattr(token_records, "_PORTION_BYTES", 2000)
    monkeypatch.setattr(token_records, "_REMEMBERED_BYTES", 5000)
    rows = make_edge_case_documents()
    tokenizer_file = f"{tokenizer_dir}/{name}.json"
    write_token_records(
        create_documents_df(spark, rows), str(tmp_path), tokenizer_file, end_id, by_word
    )
    assert to_multiset(
        read_token_records(spark, str(tmp_path)).drop("start")
    ) == to_multiset(encode_documents(tokenizer_file, rows, end_id))


def test_files_follow_the_documented_format(written):
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32

    doc_ids = []
    for path in sorted(written.glob("*.records")):
        data, offset, offsets = path.read_bytes(), 0, []
        while offset < len(data):
            length, checksum = struct.unpack_from("<QI", data, offset)
            payload = data[offset + 12 : offset + 12 + length]
            assert checksum == masked_crc32(data[offset : offset + 8])
            assert struct.unpack_from("<I", data, offset + 12 + length) == (
                masked_crc32(payload),
            )
            doc_ids.append(struct.unpack_from("<q", payload)[0])
            offsets.append(offset)
            offset += length + 16
        assert offsets == np.fromfile(path.with_suffix(".index"), "<i8")[::2].tolist()
    assert doc_ids == list(range(200))


def test_seeded_shuffle_is_deterministic_and_ignores_orphan_files(spark, written):
    (written / "tokens-000000-of-a-lost-executor.records").write_bytes(b"cut off")
    unshuffled, shuffled, same_seed_rows, other_seed_rows = (
        read_token_records(spark, str(written), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed_rows != other_seed_rows
    assert unshuffled != shuffled
    assert to_multiset(unshuffled) == to_multiset(shuffled)


@pytest.mark.parametrize(
    ("suffix", "place"), [("records", 3), ("records", 30), ("index", 16), ("index", 24)]
)
def test_detects_file_corruption(spark, written, suffix, place):
    path = min(written.glob(f"*.{suffix}"))
    data = bytearray(path.read_bytes())
    data[place] ^= 1  # Flip one bit to simulate corruption.
    path.write_bytes(data)
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_token_records(spark, str(written)).collect()
