"""Tests for the quality rules and the ledger of per-document rule results."""

import re

import pyarrow.parquet as pq

from eventsieve.llm import quality, queries
from eventsieve.llm.frames import read_table
from tests.llm.corpus import (
    to_multiset,
    compute_repeat_masks,
    create_documents_df,
    generate_text,
    read_documents,
    split_words,
)

# Synthetic texts mapped to the quality rules they are expected to fail.
QUALITY_CASES = {
    generate_text(1, 200): set(),
    generate_text(2, 49): {"too_short"},
    generate_text(3, 30).replace("\n", " ") * 4: {"repeated_phrases"},
    generate_text(4, 200).replace(" ", " #"): {"symbols"},
    generate_text(5, 200).upper(): {"shouting"},
    " ".join(map(str, range(1000, 1100))): {"few_letters", "unfinished_lines"},
    generate_text(6, 100)
    + "\nMenu." * 9: {"mostly_repeated_lines", "some_repeated_lines"},
    generate_text(7, 100) + "\nMenu." * 4: {"some_repeated_lines"},
    generate_text(8, 100).replace(" ", "xxxxxxxxxx "): {"word_length"},
    generate_text(9, 100_001): {"too_long"},
    None: {"too_short"},
}


def reference_quality_metrics(text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeated_words = sum(compute_repeat_masks([words], 3)[0])
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_query_metrics_match_reference(spark, corpus_dir):
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (row[0], *reference_quality_metrics(row[1]))
        for row in read_documents(corpus_dir)
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_filter_decisions_match_quality_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    actual = (
        queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    label_matches = [
        row.kept == labels[row.doc_id] for row in actual if row.doc_id in labels
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) > 100


def test_ledger_supports_policies_and_ablations_without_document_text(spark, tmp_path):
    docs_df = create_documents_df(spark, enumerate(QUALITY_CASES))
    ledger_df = quality.write_ledger(docs_df, str(tmp_path / "ledger"))
    failures = list(QUALITY_CASES.values())
    bitmasks = [
        sum(map(quality.RULE_BITS.get, failed_rules)) for failed_rules in failures
    ]
    assert to_multiset(ledger_df.select("doc_id", "failed_bits")) == to_multiset(
        enumerate(bitmasks)
    )

    ablations = {
        (row.policy, row.rule): row
        for row in quality.compute_ablations(ledger_df).collect()
    }
    for policy in (quality.BASE, quality.STANDARD, quality.STRICT):
        policy_failures = [
            failed_rules & set(policy.rules) for failed_rules in failures
        ]
        passing_ids = [
            (doc_id,)
            for doc_id, failed_rules in enumerate(policy_failures)
            if not failed_rules
        ]
        assert to_multiset(
            quality.apply_policy(ledger_df, policy).filter("kept").select("doc_id")
        ) == to_multiset(passing_ids)
        assert to_multiset(
            quality.filter_by_policy(docs_df, policy).select("doc_id")
        ) == to_multiset(passing_ids)
        for rule in policy.rules:
            expected = (
                len(passing_ids),
                sum(rule in failed_rules for failed_rules in policy_failures),
                policy_failures.count({rule}),
            )
            assert ablations[policy.version, rule][2:5] == expected
    assert (
        ablations["strict-1", "mostly_repeated_lines"].always_with
        == quality.RULE_BITS["some_repeated_lines"]
    )


def test_filter_preserves_schema_and_computes_metrics_once_without_python_udf_or_shuffle(
    spark, odd_corpus_dir, capsys
):
    docs_df = read_table(spark, odd_corpus_dir, "documents")
    filtered_df = quality.filter_by_policy(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df) < to_multiset(docs_df)
    quality.filter_by_policy(docs_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array(") == 1
    assert not re.search("Exchange|Python|Arrow", plan)
