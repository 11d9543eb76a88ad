"""Hamming-distance similarity search over 64-bit fingerprints, using Burkhard-Keller (BK) trees (1973).

A node's children are keyed by their distance to it. By the triangle inequality, a query at distance d from a
node only needs to follow the edges from d - radius to d + radius.

A single tree would not fit in memory and would prune poorly, so fingerprints are sharded first. When split into
blocks, two fingerprints within the radius differ in at most that many blocks. Each combination of matching blocks
defines a table, and each value of those blocks a shard, so every close pair shares at least one shard. A skewed
shard, such as one for a text with many near-duplicates, is split into several trees of bounded size, and its
fingerprints are searched in each.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm import arrays
from eventsieve.llm.frames import stored
from eventsieve.operators.components import star_edges

# Broadcast forests of up to this many nodes (16 bytes each). Larger forests use a sort-merge join with the queries.
MAX_BROADCAST_NODES = 500_000

_DISTANCES = 65
_USUAL_SHARD_NODES = 64
_NODES_AT_ONCE = 1 << 16
_LINKS_AT_ONCE = 1 << 20

_TREES = "shard BIGINT, part BIGINT, nodes ARRAY<BIGINT>, edges ARRAY<BIGINT>"


def build_similarity_edges(
    fingerprints: DataFrame, radius: int, tree_nodes: int = 2048
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all ``fingerprint`` pairs within ``radius`` bits.

    ``tree_nodes`` is the approximate maximum number of nodes per tree. It does not affect the components.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius must be from 0 to 31 bits.")
    distinct_fingerprints = stored(fingerprints.select("fingerprint").distinct())
    masks = enumerate(table_masks(distinct_fingerprints.count(), radius))
    shard_keys = [
        F.xxhash64(F.lit(table_idx), F.col("fingerprint").bitwiseAND(mask))
        for table_idx, mask in masks
    ]
    entries = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*shard_keys)).alias("shard")
    )
    shard_sizes = stored(entries.groupBy("shard").count().filter("count > 1"))
    salt = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / tree_nodes)).alias(
        "part"
    )
    # Spark's size estimate ignores the rows added by explode, so set the join strategy explicitly.
    grouped = entries.join(shard_sizes.hint("merge"), "shard").groupBy("shard", salt)
    trees = stored(
        grouped.agg(F.collect_list("fingerprint").alias("nodes")).mapInArrow(
            _build_trees, _TREES
        )
    )

    queries = trees.selectExpr("shard", "part AS query_part", "nodes AS queries")
    num_nodes = shard_sizes.groupBy().sum("count").first()[0] or 0
    trees = trees.hint("broadcast" if num_nodes <= MAX_BROADCAST_NODES else "merge")
    # Distance is symmetric, so each pair of parts only needs to be searched in one direction.
    queries = queries.selectExpr(
        "shard", "explode(sequence(0, query_part)) AS part", "queries"
    )
    queries_with_trees = queries.repartition("shard", "part").join(
        trees, ["shard", "part"]
    )
    return queries_with_trees.mapInArrow(
        partial(_search_trees, radius), "a BIGINT, b BIGINT"
    )


def table_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return each table's shard key bitmask as a signed integer. Larger inputs get more tables with longer keys."""
    num_blocks = radius + 1
    while (
        num_blocks < 2 * radius
        and num_fingerprints >> (64 * (num_blocks - radius) // num_blocks)
        > _USUAL_SHARD_NODES
    ):
        num_blocks += 1
    masks = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    return (
        np.array(list(map(sum, combinations(masks, num_blocks - radius))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def build_forest(nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Insert each node, in order, into the tree at its root. All trees are built together, one level at a time.

    Returns each node's incoming edge, encoded as ``parent * 65 + distance``. Roots have a self-loop.
    """
    edges = roots * _DISTANCES
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    parents = roots[pending]
    while len(pending):
        candidate_edges = parents * _DISTANCES + np.bitwise_count(
            nodes[pending] ^ nodes[parents]
        )
        _, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = candidate_edges[first_idx]
        parents = pending[first_idx][inverse_idx]
        pending, parents = pending[parents != pending], parents[parents != pending]
    return edges


def search(
    nodes: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, node) values within ``radius`` bits. Each query searches the tree at its root."""
    children = np.argsort(edges)
    edges, stack = edges[children], [(queries, roots)]
    while stack:
        query, node = stack.pop()
        if len(query) > _NODES_AT_ONCE:
            stack += zip(np.array_split(query, 2), np.array_split(node, 2), strict=True)
        elif len(query):
            distance = np.bitwise_count(query ^ nodes[node]).astype(np.int64)
            yield query[distance <= radius], nodes[node[distance <= radius]]
            low = np.searchsorted(
                edges, node * _DISTANCES + np.maximum(distance - radius, 1)
            )
            high = np.searchsorted(
                edges, node * _DISTANCES + np.minimum(distance + radius, 64), "right"
            )
            query_idx, child_offsets = arrays.expand_counts(high - low)
            stack.append((query[query_idx], children[low[query_idx] + child_offsets]))


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _flatten_to_uint64(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().view(np.uint64)


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a BK-tree for each row and append its ``edges``, with parent indices relative to that tree."""
    for batch in batches:
        for trees in (
            batch[row_slice]
            for row_slice in arrays.slice_by_size(
                _lengths(batch["nodes"]), _NODES_AT_ONCE
            )
        ):
            offsets = arrays.lengths_to_offsets(_lengths(trees["nodes"]))
            roots = np.repeat(offsets[:-1], np.diff(offsets))
            edges = (
                build_forest(_flatten_to_uint64(trees["nodes"]), roots)
                - roots * _DISTANCES
            )
            yield trees.append_column("edges", pa.ListArray.from_arrays(offsets, edges))


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for its queries, compacting the matches into star edges as they accumulate."""
    for batch in batches:
        for trees in (
            batch[row_slice]
            for row_slice in arrays.slice_by_size(
                _lengths(batch["nodes"]), _NODES_AT_ONCE
            )
        ):
            roots = arrays.lengths_to_offsets(_lengths(trees["nodes"]))[:-1]
            edges = (
                trees["edges"].flatten().to_numpy()
                + np.repeat(roots, _lengths(trees["nodes"])) * _DISTANCES
            )
            query_roots = np.repeat(roots, _lengths(trees["queries"]))
            pairs = np.zeros((2, 0), np.uint64)
            for matches in search(
                _flatten_to_uint64(trees["nodes"]),
                edges,
                _flatten_to_uint64(trees["queries"]),
                query_roots,
                radius,
            ):
                pairs = np.hstack(
                    [pairs, np.compress(matches[0] != matches[1], matches, axis=1)]
                )
                if pairs.shape[1] > _LINKS_AT_ONCE:
                    pairs = np.array(star_edges(*pairs))
            yield pa.record_batch(
                list(star_edges(*pairs.view(np.int64))), names=["a", "b"]
            )
