"""Tests for byte-level and word-level substring deduplication against brute-force window counts."""

import random
import re
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventsieve.llm import arrays, collection_bwt, queries
from eventsieve.llm.substring_dedup import remove_repeated_passages
from eventsieve.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    to_multiset,
    compute_repeat_masks,
    create_documents_df,
    generate_text,
    read_documents,
    split_words,
)


def kept_bytes(rows, min_length):
    texts = [(row[1] or "").encode() for row in rows]
    for row, text, mask in zip(
        rows, texts, compute_repeat_masks(texts, min_length), strict=True
    ):
        deduplicated = bytes(
            byte
            for byte, is_repeated in zip(text, mask, strict=True)
            if not is_repeated
        )
        yield row[0], len(text), sum(mask), len(re.findall(b"\1+", mask)), deduplicated


def remove_repeated_words(rows, min_length):
    sequences = [tuple(split_words(row[1])) for row in rows]
    for row, words, mask in zip(
        rows, sequences, compute_repeat_masks(sequences, min_length), strict=True
    ):
        yield row[0], len(words), sum(mask), " ".join(
            word
            for word, is_repeated in zip(words, mask, strict=True)
            if not is_repeated
        )


def assert_is_suffix_array(strings, memory_bytes, spill_dir):
    data, offsets = arrays.flatten(pa.array(strings, pa.binary()))
    with collection_bwt.index_files(
        len(data) + len(strings), memory_bytes, spill_dir
    ) as files:
        index = np.concatenate(list(collection_bwt.build_index(data, offsets, files)))[
            len(strings) :
        ]
    end_indices = np.searchsorted(offsets, index["suffix"], "right")
    suffixes = [
        data[start : offsets[end_idx]].tobytes()
        for start, end_idx in zip(index["suffix"], end_indices, strict=True)
    ]
    assert sorted(index["suffix"]) == list(range(len(data)))
    assert suffixes == sorted(suffixes)
    assert index["common"].tolist() == [
        len(commonprefix(pair)) for pair in pairwise([b"", *suffixes])
    ]
    assert index["symbol"].tolist() == [
        0 if start in offsets else data[start - 1] for start in index["suffix"]
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=25).map(bytes),
        min_size=1,
        max_size=8,
    )
)
def test_index_contains_suffix_array_lcp_array_and_bwt(strings):
    assert_is_suffix_array(strings, 1 << 20, "")


@pytest.mark.parametrize("memory_bytes", [0, 1 << 20])
def test_multi_page_index_is_correct_and_cleans_up_spill_files(
    monkeypatch, tmp_path, memory_bytes
):
    monkeypatch.setattr(collection_bwt, "PAGE_ENTRIES", 16)
    rng = random.Random(1)
    strings = [
        bytes(rng.choices(b"aaabbc\x00", k=rng.randint(0, 40))) for _ in range(12)
    ]
    assert_is_suffix_array(strings + strings[:2], memory_bytes, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_repeated_bytes_query(spark, corpus_dir):
    expected = [
        (*row[:4], sha256(row[4]).hexdigest())
        for row in kept_bytes(read_documents(corpus_dir), 400)
    ]
    assert to_multiset(queries.repeated_bytes(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_repeated_passages_query(spark, corpus_dir):
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest())
        for row in remove_repeated_words(read_documents(corpus_dir), 35)
    ]
    assert to_multiset(queries.repeated_passages(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_repeated_passages_match_reference_sql(spark, sample_corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert to_multiset(
        queries.repeated_passages(spark, sample_corpus_dir)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("length", "options"), [(14, {"memory_bytes": 0}), (16, {"max_pieces": 3}), (1, {})]
)
def test_byte_dedup_handles_small_alphabet_disk_spill_and_oversized_buckets(
    spark, length, options
):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aaabé", k=rng.randint(0, 150))))
        for doc_id in range(80)
    ]
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), length, **options
    )
    result_df = result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "kept"
    )
    assert to_multiset(result_df) == to_multiset(kept_bytes(rows, length))


@pytest.mark.parametrize("max_pieces", [2, 2000])
def test_passage_dedup_handles_small_vocabulary_and_mixed_whitespace(spark, max_pieces):
    rng = random.Random(2)
    words = ["a ", "a\n\n", "A\t", "averyveryverylongword1 ", "averyveryverylongword2 "]
    rows = [
        (doc_id, "".join(rng.choices(words, k=rng.randint(0, 150))))
        for doc_id in range(80)
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), 8, max_pieces
    )
    assert to_multiset(
        result_df.select("doc_id", "n_words", "n_removed", "kept")
    ) == to_multiset(remove_repeated_words(rows, 8))


def test_repeats_require_min_length_and_do_not_span_documents(spark):
    text = generate_text(1, 300).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{text[:400]}>"),
        (2, f"[{text[:400]}]"),
        (3, f"<{text[400:799]}"),
        (4, f"{text[400:799]}]"),
    ]
    rows += [(5, text[800:1000]), (6, text[1000:1200]), (7, text[800:1200])]
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows).coalesce(1)
    ).filter("n_removed > 0")
    assert to_multiset(
        result_df.selectExpr("doc_id", "inline(removed)", "kept")
    ) == to_multiset([(1, 1, 401, b"<>"), (2, 1, 401, b"[]")])
