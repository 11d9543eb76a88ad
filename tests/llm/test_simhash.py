"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from eventsieve.llm import bk_trees, queries
from eventsieve.llm.frames import read_table
from eventsieve.llm.simhash import drop_near_duplicates
from tests.llm.corpus import ascii_lower, to_multiset, read_documents, split_words


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    ]


def generate_fingerprint_clusters(seed):
    """Generate small clusters of fingerprints a few bits apart, plus one dense cluster."""
    rng, fingerprints = random.Random(seed), [0, 2**64 - 1, 2**63]
    for _ in range(40):
        fingerprints.append(rng.getrandbits(64))
        fingerprints += [
            fingerprints[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            for _ in range(6)
        ]
    return fingerprints + [
        fingerprints[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 4))
        for _ in range(300)
    ]


def test_simhash_groups_assigns_min_doc_id_in_component(spark, corpus_dir):
    docs = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text, _ in read_documents(corpus_dir)
    ]
    fingerprints = [value for _, value in docs]
    components = connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    d
                    for d, value in docs
                    if value in components[fingerprint] and d is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in docs
    ]
    assert to_multiset(queries.simhash_groups(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_search_matches_brute_force(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "_NODES_AT_ONCE", 100)
    nodes = np.array(list(set(generate_fingerprint_clusters(radius))), np.uint64)
    roots = np.zeros(len(nodes), np.int64)
    batches = bk_trees.search(
        nodes, bk_trees.build_forest(nodes, roots), nodes, roots, radius
    )
    actual = [
        pair
        for probes, matches in batches
        for pair in zip(probes.tolist(), matches.tolist(), strict=True)
    ]
    values = nodes.tolist()
    assert to_multiset(actual) == to_multiset(
        (a, b) for a in values for b in values if (a ^ b).bit_count() <= radius
    )


@pytest.mark.parametrize(
    "constants",
    [{}, {"MAX_BROADCAST_NODES": 0, "_USUAL_SHARD_NODES": -1, "_LINKS_AT_ONCE": 10}],
)
def test_similarity_edges_preserve_components_across_sharding_and_join_strategies(
    spark, monkeypatch, constants
):
    for name, value in constants.items():
        monkeypatch.setattr(bk_trees, name, value)
    fingerprints = generate_fingerprint_clusters(1)
    signed_df = spark.createDataFrame(
        [(v,) for v in np.array(fingerprints, np.uint64).view(np.int64).tolist()],
        ["fingerprint"],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in bk_trees.build_similarity_edges(
            signed_df, 4, tree_nodes=16
        ).collect()
    ]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark, odd_corpus_dir):
    docs_df = read_table(spark, odd_corpus_dir, "documents")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df) < to_multiset(docs_df)
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text, _ in read_documents(odd_corpus_dir)
    ]
    fingerprints = [value for _, value in rows]
    groups = set(
        connected_components(
            fingerprints, find_pairs_within_radius(fingerprints, 4)
        ).values()
    )
    min_doc_ids = [
        (
            min(
                (d for d, value in rows if value in group and d is not None),
                default=None,
            ),
        )
        for group in groups
    ]
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(min_doc_ids)
