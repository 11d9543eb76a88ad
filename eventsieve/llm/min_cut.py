"""Optimal binary labelling of graph nodes via max-flow/min-cut (Greig, Porteous and Seheult, 1989)."""

from collections import defaultdict
from collections.abc import Iterable, Sequence


def source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the node set that maximizes the sum of its ``gains`` minus the total weight of the cut ``edges``.

    A positive gain is the capacity from the source to a node; a negative gain is the capacity from the node to the
    sink. Flow is pushed along shortest augmenting paths until none remain. The nodes still reachable in the residual
    graph form the source side of the minimum cut. Ties resolve to the smallest set.
    """
    excess = list(gains)
    residual = [defaultdict(int) for _ in gains]
    for u, v, weight in edges:
        residual[u][v] += weight
        residual[v][u] += weight
    while True:
        reachable = [node for node, amount in enumerate(excess) if amount > 0]
        predecessors = dict.fromkeys(reachable)
        for node in reachable:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in predecessors:
                    predecessors[neighbour] = node
                    reachable.append(neighbour)
        if not (sinks := [node for node in reachable if excess[node] < 0]):
            return set(reachable)
        for sink in sinks:
            _augment_path(sink, predecessors, excess, residual)


def _augment_path(
    sink: int,
    predecessors: dict[int, int | None],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    """Push flow along the path to ``sink``, up to its bottleneck capacity."""
    path, node = [], sink
    while (predecessor := predecessors[node]) is not None and residual[predecessor][
        node
    ]:
        path.append((predecessor, node))
        node = predecessor
    bottleneck = min(excess[node], -excess[sink], *(residual[u][v] for u, v in path))
    if bottleneck <= 0:
        # Later paths through these nodes are also blocked, so prune them to avoid traversing them again.
        predecessors.update((v, None) for _, v in path)
        return
    excess[node] -= bottleneck
    excess[sink] += bottleneck
    for u, v in path:
        residual[u][v] -= bottleneck
        residual[v][u] += bottleneck
