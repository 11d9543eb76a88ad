"""Connected components of a graph with 64-bit node ids.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which shorten chains geometrically and never add edges. Before each
iteration, every task also contracts its edges locally, which resolves most components immediately.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from eventsieve.functions.sql import exprs
from eventsieve.sources.scratch import materialize

# Lets the task functions below run on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches of edges contracted at a time. Bounds memory usage per task.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a neighbour and its ``component``, the minimum node id connected to it.

    ``edges`` has the columns ``a`` and ``b``. Edge direction and duplicate edges are ignored.
    """
    contracted = _contract_edges(
        edges.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
    )
    while not _is_star_forest(contracted):
        contracted = _contract_edges(_small_star(materialize(_large_star(contracted))))
    return contracted.toDF("node", "component").unionByName(
        contracted.selectExpr("low AS node", "low AS component").distinct()
    )


def star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract in-memory edges into stars, returning the leaf nodes and the root (minimum node id) of each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    low, high = np.sort(endpoints.reshape(2, -1), axis=0)
    root = np.arange(len(nodes))
    while len(high):
        np.minimum.at(root, high, low)
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        unmerged = root[high] != root[low]
        low, high = np.sort([root[high[unmerged]], root[low[unmerged]]], axis=0)
    is_leaf = nodes[root] != nodes
    return nodes[is_leaf], nodes[root[is_leaf]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).toDF("low", "lowest")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    return edges.join(min_neighbours, "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Spark splits a skewed join partition only if the other side is a plain shuffle, not an aggregation.
    return materialize(edges.groupBy("high").agg(*exprs("min(low) AS lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, true AS leaf), struct(low AS node, false AS leaf)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(*exprs("max(leaf) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    # Long chains usually consist of nearby ids, which range partitioning co-locates.
    partitioned = edges.distinct().repartitionByRange("low", "high")
    return materialize(
        partitioned.mapInArrow(_contract_batches, "high BIGINT, low BIGINT")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk)
        yield pa.record_batch(
            list(star_edges(table["high"], table["low"])), names=["high", "low"]
        )
