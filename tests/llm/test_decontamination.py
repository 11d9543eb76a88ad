"""Tests for benchmark contamination detection against a brute-force comparison of every window and item."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventsieve.llm import arrays, decontamination, queries
from eventsieve.llm.decontamination import (
    HammingIndex,
    drop_contaminated,
    find_contamination,
    window_fingerprints,
)
from eventsieve.llm.frames import read_table, stored
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    generate_text,
    read_documents,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def normalize_and_tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def weighted_shingles(words):
    counts = Counter(" ".join(words[i : i + 5]).encode() for i in range(len(words) - 4))
    return Counter({shingle: count * len(shingle) for shingle, count in counts.items()})


def reference_matches(text, items):
    words, matches = normalize_and_tokenize(text), {}
    doc_shingles = weighted_shingles(words)
    for item_id, item in items:
        item_shingles, size = weighted_shingles(normalize_and_tokenize(item)), len(
            normalize_and_tokenize(item)
        )
        if item_shingles & doc_shingles:
            windows = (
                weighted_shingles(words[max(start, 0) : start + size])
                for start in range(5 - size, len(words))
            )
            max_jaccard = max(
                (item_shingles & window).total() / (item_shingles | window).total()
                for window in windows
            )
            if max_jaccard >= 0.8:
                matches[item_id] = max_jaccard
    return matches


def test_query_matches_brute_force_reference(spark, corpus_dir):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    matches = [
        (doc_id, reference_matches(text, items))
        for doc_id, text, _ in read_documents(corpus_dir)
    ]
    expected = [
        (
            doc_id,
            bool(scores),
            len(scores),
            max(scores.values(), default=0),
            tuple(sorted(scores)),
        )
        for doc_id, scores in matches
    ]
    actual = queries.benchmark_contamination(spark, corpus_dir).collect()
    assert to_multiset(
        (*row[:4], tuple(match.item_id for match in row.matches)) for row in actual
    ) == to_multiset(expected)


@pytest.mark.parametrize("radius", [0, 5, 8])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for value in fingerprints
        for flips in range(12)
    ]
    index = HammingIndex(np.array(fingerprints, np.uint64), np.arange(60) % 10, radius)
    for group in range(10):
        pairs = (
            (probe_idx, item_idx)
            for probe_idx in range(len(probes))
            for item_idx in range(group, 60, 10)
        )
        expected = {
            (probe_idx, item_idx)
            for probe_idx, item_idx in pairs
            if (probes[probe_idx] ^ fingerprints[item_idx]).bit_count() <= radius
        }
        assert index.within_radius(np.array(probes, np.uint64), group) == expected


@pytest.mark.parametrize("lengths", [[2, 9, 255], [9, 700]])
def test_window_fingerprints_match_bitwise_majority_vote(lengths):
    hashes = np.random.default_rng(1).integers(1, 4, 20_000, dtype=np.uint64)
    bigram_bits = np.unpackbits(
        arrays.mix64(hashes[:-1] * arrays.GOLDEN_GAMMA + hashes[1:]).view(np.uint8)
    ).reshape(-1, 64)
    for length, fingerprints in zip(
        lengths, window_fingerprints(hashes, lengths), strict=True
    ):
        for start in (0, 300, 8191, 8192, len(hashes) - length):
            majority = (
                2 * bigram_bits[start : start + length - 1].sum(axis=0) > length - 1
            )
            assert fingerprints[start] == np.packbits(majority).view(np.uint64)[0]


def test_multi_pass_search_detects_items_across_lengths_casing_and_positions(spark):
    items = [
        (size, generate_text(f"item {size}", size)) for size in (4, 5, 6, 13, 40, 300)
    ]
    templates = "{0}", "{0} {1}", "{1} {0}", "{1} “{2}”—{1}"
    rows = [
        (size, template.format(item, generate_text(1, 50), item.upper()))
        for size, item in items
        for template in templates
    ]
    rows += [
        (-1, " ".join(items[4][1].split()[:20])),
        (-2, " ".join(items[4][1].split()[20:])),
    ]
    docs_df = create_documents_df(spark, rows).coalesce(1)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    matches_df = find_contamination(docs_df, benchmark_df, pass_items=4).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert to_multiset(matches_df.drop("first_word")) == to_multiset(
        (size, size, 1.0) for size, _ in items[1:] for _ in templates
    )
    assert {
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    } == {4, -1, -2}


def test_multi_pass_search_materializes_only_hits_and_matches_single_pass(
    spark, odd_corpus_dir, monkeypatch
):
    docs_df = read_table(spark, odd_corpus_dir, "documents")
    docs_df = docs_df.union(docs_df).union(docs_df.withColumn("doc_id", F.lit(None)))
    items = [
        (item_id, " ".join(generate_text(item_id, 20 + 9 * item_id).split()[5:45]))
        for item_id in (10, 11, 12)
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(stored(df))
        return materialized_dfs[-1]

    def run_detection(pass_items):
        flagged_df = find_contamination(
            docs_df.coalesce(2), benchmark_df, pass_items=pass_items
        )
        return to_multiset(flagged_df.withColumn("matches", F.to_json("matches")))

    monkeypatch.setattr(decontamination, "stored", materialize_and_record)
    assert run_detection(1) == run_detection(3)
    assert materialized_dfs
    assert all(
        "text" not in df.columns and 0 < df.count() < docs_df.count() / 10
        for df in materialized_dfs
    )


def test_detects_near_duplicates_with_high_recall_and_no_false_positives(spark):
    rng = random.Random(5)
    items = [
        (item_id, generate_text(f"item {item_id}", rng.randint(20, 120)))
        for item_id in range(150)
    ]
    rows = []
    for item_id, item in items:
        words = item.split()
        words[rng.choice([0, 1, -1, rng.randrange(len(words))])] = rng.choice(
            ["", "other", "two others"]
        )
        rows.append(
            (
                item_id,
                f"{generate_text(item_id, 30)} {' '.join(words)} {generate_text(-item_id, 30)}",
            )
        )
    expected = {
        doc_id for doc_id, text in rows if reference_matches(text, [items[doc_id]])
    }
    flagged_df = find_contamination(
        create_documents_df(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    actual = {row.doc_id for row in flagged_df.filter("contaminated").collect()}
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 100
