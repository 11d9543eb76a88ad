"""Tests for source mixing against a sequential reference that allocates one block at a time."""

from collections import Counter

import pytest

from eventsieve.llm import mixing, queries
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    read_documents,
    split_words,
)


def sum_by_key(pairs):
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            s: remaining_budget
            * weights[s]
            / sum(weights[t] for t in sizes if t not in capped)
            for s in sizes
            if s not in capped
        }
        if not (
            newly_capped := {
                s: 2 * sizes[s] for s in uncapped if uncapped[s] > 2 * sizes[s]
            }
        ):
            return capped | uncapped
        capped |= newly_capped


def test_query_samples_within_one_block_of_each_target(spark, corpus_dir):
    docs = [
        (doc_id, len(split_words(text)), source)
        for doc_id, text, source in read_documents(corpus_dir)
    ]
    sizes = sum_by_key((source, size) for _, size, source in docs)
    actual = queries.source_mix(spark, corpus_dir).collect()
    assert to_multiset((*row[:3], row.source) for row in actual) == to_multiset(
        (d, size, sizes[s], s) for d, size, s in docs
    )
    targets = compute_redistributed_targets(sizes)
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert dict(sum_by_key((row.source, row.taken) for row in actual)) == pytest.approx(
        targets, abs=128
    )
    assert all(0 <= row.taken <= 2 * row.size for row in actual)


def test_quotas_match_sainte_lague_allocation_and_blocks_are_full(spark):
    rows = make_edge_case_documents()[:-1]
    source_weights = [("s0", 3.0), ("s1", 1.0), ("s2", 1.0), (None, 0.1), ("s3", 0.0)]
    weights_df = spark.createDataFrame(source_weights, ["source", "weight"])
    mix = mixing.plan_mix(
        create_documents_df(spark, rows),
        weights_df,
        share=0.9,
        block_words=16,
        shard_blocks=25,
    )
    documents = mix.documents.collect()
    targets = {row.source: row.target for row in documents if row.target}
    assert set(targets) == {"s0", "s1", "s2", None}

    allocated_blocks, quotas = Counter(), Counter()
    for block in range(round(sum(targets.values()) / 16)):
        next_source = min(
            targets,
            key=lambda source: (
                -targets[source] / (2 * allocated_blocks[source] + 1),
                source or "",
            ),
        )
        allocated_blocks[next_source] += 1
        quotas[block // 25, next_source] += 1
    assert (
        sum_by_key(((row.shard, row.source), row.quota) for row in mix.quotas.collect())
        == quotas
    )

    block_sizes = sum_by_key(
        ((row.shard, row.source, row.block), row.n_words) for row in mix.spans.collect()
    )
    assert set(block_sizes.values()) == {16}
    assert Counter(block[:2] for block in block_sizes) == quotas

    sampled_rows = mix.rows.collect()
    assert sum_by_key(
        (r.doc_id, len(split_words(r.text))) for r in sampled_rows
    ) == sum_by_key((r.doc_id, r.taken) for r in documents)
    partial_rows = [
        row for row in sampled_rows if (row.doc_id, row.text, row.source) not in rows
    ]
    assert len(partial_rows) <= 2 * len(targets)
    assert all(
        any(row.text in (text or "") for _, text, _ in rows) for row in partial_rows
    )


def test_sampling_depends_on_seed_but_not_row_order(spark):
    def sample_documents(rows, seed):
        docs_df = create_documents_df(spark, rows)
        return to_multiset(
            mixing.plan_mix(
                docs_df, mixing.cycled_weights(docs_df, [1]), share=0.3, seed=seed
            ).documents
        )

    rows = make_edge_case_documents()[:-1]
    assert (
        sample_documents(rows[::-1], 1)
        == sample_documents(rows, 1)
        != sample_documents(rows, 2)
    )
