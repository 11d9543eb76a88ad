"""Detect duplication beyond individual events: overlapping uploads and users with identical activity.

Each member of a duplicate set is linked only to the set's minimum ID, avoiding pairwise edges. Group totals
are materialized before being joined back, because Spark does not split skewed keys in a join with an aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventsieve.functions.sql import exprs
from eventsieve.operators.components import connected_components
from eventsieve.reports.audience import EVENT_DATE
from eventsieve.schema import EVENT_KEY
from eventsieve.sources.scratch import materialize


def group_overlapping_uploads(uploads: DataFrame, events: DataFrame) -> DataFrame:
    """Group ``uploads`` that share valid ``events``, directly or transitively."""
    events = materialize(events.distinct())
    membership = _summarize_membership(events, EVENT_KEY, "upload_id")
    edges = events.join(membership.filter("shared"), list(EVENT_KEY)).selectExpr(
        "upload_id AS a", "lowest AS b"
    )
    components = connected_components(edges).toDF("upload_id", "component")
    event_counts = membership.groupBy(*exprs("lowest AS upload_id")).count()
    members = materialize(
        uploads.select("upload_id")
        .join(components, "upload_id", "left")
        .join(event_counts, "upload_id", "left")
        .selectExpr(
            "upload_id",
            "coalesce(component, upload_id) AS group_id",
            "coalesce(count, 0) AS events",
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        *exprs("count(*) AS group_size", "sum(events) AS group_events")
    )
    return members.join(materialize(group_sizes), "group_id").selectExpr(
        "upload_id", *group_sizes.columns
    )


def group_mirrored_users(events: DataFrame, min_events: int = 5) -> DataFrame:
    """Transitively group users who logged exactly the same distinct ``events`` on at least one day.

    Days are compared by event count and an order-independent 128-bit digest. The digest is computed
    as an aggregate, so even the largest day's events are never collected in a single task.
    """
    digests = {
        f"digest_{seed}": f"bit_xor(xxhash64({seed}, event_time, event_type))"
        for seed in (1, 2)
    }
    user_days = events.groupBy("user_id", *exprs(EVENT_DATE)).agg(
        *exprs(
            "count(*) AS size",
            *(f"{digest} AS {name}" for name, digest in digests.items()),
        )
    )
    user_days = materialize(user_days.filter(f"size >= {min_events}"))
    join_keys = ["event_date", "size", *digests]
    mirrored = materialize(
        user_days.join(
            _summarize_membership(user_days, join_keys, "user_id").filter("shared"),
            join_keys,
        ).select("user_id", "lowest")
    )
    components = connected_components(mirrored.toDF("a", "b")).toDF(
        "user_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(*exprs("count(*) AS group_size"))
    mirrored_day_counts = mirrored.groupBy("user_id").agg(
        *exprs("count(*) AS mirrored_days")
    )
    return (
        components.join(mirrored_day_counts, "user_id")
        .join(materialize(group_sizes), "group_id")
        .selectExpr("user_id", *group_sizes.columns, "mirrored_days")
    )


def _summarize_membership(
    df: DataFrame, key_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Return each key's minimum member (``lowest``) and whether it has multiple distinct members (``shared``)."""
    agg_exprs = exprs(
        f"min({member_col}) AS lowest",
        f"max({member_col}) > min({member_col}) AS shared",
    )
    return materialize(df.groupBy(*key_cols).agg(*agg_exprs))
