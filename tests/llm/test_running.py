"""Tests for running corpus queries from the CLI and recovering from executor loss."""

import pytest

from eventsieve.llm import queries
from eventsieve.llm.__main__ import main
from tests.llm.corpus import to_multiset
from tests.test_lost_executor import simulate_executor_loss


def test_cli_writes_query_output(spark, odd_corpus_dir, tmp_path):
    main(["page_texts", "--tables", odd_corpus_dir, "--output", str(tmp_path / "out")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        queries.page_texts(spark, odd_corpus_dir)
    )


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.language_model_scores, queries.source_mix],
)
def test_results_are_unchanged_by_executor_loss_after_each_step(
    spark, odd_corpus_dir, monkeypatch, query
):
    expected = to_multiset(query(spark, odd_corpus_dir))
    writer_cls = type(spark.range(0).write)
    original_write = writer_cls.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(writer_cls, "parquet", write_with_executor_loss)
    result_df = query(spark, odd_corpus_dir)
    for _ in range(2):
        assert to_multiset(result_df) == expected
        simulate_executor_loss(spark)
