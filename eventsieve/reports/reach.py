"""Markov chain probability of reaching a goal from each event type before the session ends.

The chain is solved by block Jacobi iteration. Event types are ranked by frequency and partitioned into blocks. In
each iteration, a task solves one block exactly, using the previous iteration's values for the other blocks. Most
transitions are between frequent types, which share the first block, so only rare cross-block transitions add iterations.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from eventsieve.functions.sql import exprs, quote
from eventsieve.operators.numbering import with_position
from eventsieve.sources.scratch import materialize

# Pickle by value so the UDF below can run on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 1e-10


def compute_reach_probabilities(
    transitions: DataFrame, goal: str = "purchase", block_types: int = 1000
) -> DataFrame:
    """Compute ``event_type``, ``event_count`` and ``reach`` from the output of ``count_transitions``."""
    transitions = materialize(transitions)
    event_types = transitions.groupBy(*exprs("from_type AS event_type")).agg(
        *exprs("sum(transitions) AS event_count")
    )
    event_types = with_position(event_types, ["-event_count", "event_type"], "state")
    sources = event_types.selectExpr("event_type AS from_type", "state")
    targets = event_types.selectExpr("event_type AS to_type", "state AS next")
    steps = (
        transitions.filter(f"from_type != {quote(goal)}")
        .join(sources, "from_type")
        .join(targets, "to_type")
    )
    steps = materialize(steps.select("state", "next", "share"))

    # ``undecided`` is the probability mass of paths not yet followed to completion. It bounds the error.
    estimates = event_types.selectExpr("state", "0D AS reach", "1D AS undecided")
    block_expr = f"(state - 1) div {block_types} AS block"
    states = event_types.selectExpr(
        block_expr, "state", f"event_type = {quote(goal)} AS is_goal"
    ).groupBy("block")
    while not estimates.filter(f"undecided > {TOLERANCE}D").isEmpty():
        outgoing = (
            steps.join(estimates.withColumnRenamed("state", "next"), "next")
            .selectExpr(block_expr, "*")
            .groupBy("block")
        )
        estimates = materialize(
            states.cogroup(outgoing).applyInArrow(_solve_block, estimates.schema)
        )
    return event_types.join(estimates, "state").select(
        "event_type", "event_count", "reach"
    )


def _solve_block(states: pa.Table, steps: pa.Table) -> pa.Table:
    states = states.sort_by("state")
    first_state = states["state"][0].as_py()
    num_states = len(states)
    is_goal = states["is_goal"].to_numpy()
    source = steps["state"].to_numpy() - first_state
    target = steps["next"].to_numpy() - first_state
    probabilities = steps["share"].to_numpy()
    in_block = (target >= 0) & (target < num_states)
    transition_matrix = np.zeros((num_states, num_states))
    transition_matrix[source[in_block], target[in_block]] = probabilities[in_block]

    def solve(column: str, goal_value: float) -> np.ndarray:
        rhs = (
            np.bincount(
                source, probabilities * steps[column].to_numpy() * ~in_block, num_states
            )
            + goal_value * is_goal
        )
        # Exclude states with no path to a positive right-hand side, so their result is exactly 0.
        active = rhs > 0
        while not np.array_equal(
            active, expanded := active | (transition_matrix @ active > 0)
        ):
            active = expanded
        solution = np.zeros(num_states)
        solution[active] = np.linalg.solve(
            np.eye(active.sum()) - transition_matrix[np.ix_(active, active)],
            rhs[active],
        )
        return np.where(is_goal, goal_value, solution.clip(0, 1))

    return pa.table(
        {
            "state": states["state"],
            "reach": solve("reach", 1.0),
            "undecided": solve("undecided", 0.0),
        }
    )
