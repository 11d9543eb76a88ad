"""Tests for the n-gram backoff automaton against a token-by-token implementation of the interpolation formula."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventsieve.llm import pooled_counts, queries
from eventsieve.llm.backoff import Smoothing
from eventsieve.llm.language_model import score_documents
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_documents,
    read_documents,
    split_words,
)

END_TOKEN = None


def reference_scores(rows, is_training_doc, order):
    """Yield the expected ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for each row."""
    smoothing = Smoothing()
    sequences = [
        (END_TOKEN, *split_words(ascii_lower(row[1])), END_TOKEN) for row in rows
    ]
    ngram_counts = Counter()
    context_counts = Counter()
    for row, tokens in zip(rows, sequences, strict=True):
        for end in range(1, len(tokens)) if is_training_doc(row[0]) else ():
            for start in range(max(end - order + 1, 0), end + 1):
                ngram_counts[tokens[start : end + 1]] += 1
                context_counts[tokens[start:end]] += 1
    smoothed_total = context_counts[()] + 0.5 * (
        sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )
    for row, tokens in zip(rows, sequences, strict=True):
        unigram_score = score = 0
        for end in range(1, len(tokens)):
            probability = (ngram_counts[tokens[end : end + 1]] + 0.5) / smoothed_total
            unigram_score += math.log10(probability)
            for start in reversed(range(max(end - order + 1, 0), end)):
                if context_count := context_counts[tokens[start:end]]:
                    weight = (
                        smoothing.max_trust
                        * context_count
                        / (context_count + smoothing.prior_count)
                    )
                    probability = (
                        weight * ngram_counts[tokens[start : end + 1]] / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        yield row[0], len(tokens) - 1, sum(
            (token,) in ngram_counts for token in tokens[1:]
        ), context_counts[()], unigram_score, score


def assert_same_scores(actual, expected):
    actual = actual.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[1]))
        for rows in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


def test_query_trains_on_80_percent_split_and_scores_all_documents(spark, corpus_dir):
    def is_training_doc(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 != 1

    scores_df = queries.language_model_scores(spark, corpus_dir)
    assert_same_scores(
        scores_df, reference_scores(read_documents(corpus_dir), is_training_doc, 3)
    )
    assert all(
        row.held_out != is_training_doc(row.doc_id) for row in scores_df.collect()
    )


@pytest.mark.parametrize(("order", "below"), [(1, 104), (5, 104), (2, -(2**63))])
def test_scores_match_reference_for_other_orders_small_blocks_and_empty_training_set(
    spark, order, below
):
    rows = make_edge_case_documents()[:-1]
    scores_df = score_documents(
        create_documents_df(spark, rows),
        F.col("doc_id") < below,
        order,
        block_bytes=1500,
    )
    assert_same_scores(
        scores_df,
        reference_scores(
            rows, lambda doc_id: doc_id is not None and doc_id < below, order
        ),
    )


def test_scores_match_reference_with_two_level_count_fan_out(spark, monkeypatch):
    monkeypatch.setattr(
        pooled_counts,
        "FAN_OUT_BITS",
        (4 * spark.sparkContext.defaultParallelism).bit_length() // 3,
    )
    rows = make_edge_case_documents()[:-1]
    scores_df = score_documents(
        create_documents_df(spark, rows), F.col("doc_id") > 9, order=2, block_bytes=1500
    )
    assert_same_scores(
        scores_df,
        reference_scores(rows, lambda doc_id: doc_id is not None and doc_id > 9, 2),
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    texts, longest_texts = [""], [""]
    for _ in range(8):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "unseen")
        ]
        texts += longest_texts
    rows = [(-1, "a a"), (-1, "a")] + [(-1, "")] * 30 + list(enumerate(texts))
    scores_df = score_documents(
        create_documents_df(spark, rows), F.col("doc_id") < 0
    ).filter("NOT learned")
    assert 0.999 < scores_df.agg(F.sum(F.pow(F.lit(10), "score"))).first()[0] <= 1


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    score, unigram_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert score > unigram_score
