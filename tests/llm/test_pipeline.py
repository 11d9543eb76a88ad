"""Tests for the corpus pipeline stages, from raw documents to shards."""

import pytest

import corpus_pipeline
from eventsieve.llm.frames import read_table
from tests.llm.corpus import to_multiset, split_words


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_each_stage_handles_edge_cases_and_preserves_schema(
    spark, odd_corpus_dir, stage
):
    docs_df = read_table(spark, odd_corpus_dir, "documents")
    result_df = stage(spark, docs_df, odd_corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert (
        set()
        < set(to_multiset(result_df.drop("text", "n_chars")))
        <= set(to_multiset(docs_df.drop("text", "n_chars")))
    )
    assert to_multiset(result_df) != to_multiset(docs_df)


def test_sharded_output_reflects_every_stage(spark, odd_corpus_dir):
    rows = corpus_pipeline.run(spark, odd_corpus_dir).collect()
    output_ids = {row.doc_id for row in rows}
    too_short_ids = {0, 1, 300, 301, 303}
    repetitive_ids = {306}
    duplicate_ids = {200, 201, 211, 212}
    contaminated_ids = {12}
    assert not output_ids & (
        too_short_ids | repetitive_ids | duplicate_ids | contaminated_ids
    )
    assert output_ids >= {21, 25, 26}
    # Small sources are upsampled to two epochs, so their documents appear twice in the mix.
    assert sum(len(split_words(row.text)) for row in rows if row.doc_id == 21) == 2 * (
        20 + 9 * 21
    )
    assert all(
        row.n_chars == len(row.text) and row["size"] == len(row.text.encode()) + 16
        for row in rows
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
