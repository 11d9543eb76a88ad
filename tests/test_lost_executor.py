"""Test that results stay correct when executor-local state is lost between job steps."""

import pytest

from eventsieve.plans import audience, events, records, stored
from tests import brute_force
from tests.support import assert_same_rows, rows, run_sql


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    context = spark.sparkContext._jsc.sc()
    context.env().mapOutputTracker().removeOutputsOnExecutor(context.env().executorId())
    for rdd_info in context.getRDDStorageInfo():
        context.env().blockManager().master().removeRdd(rdd_info.id(), True)


@pytest.fixture
def run_with_losses(spark, odd_dir, monkeypatch):
    """Return a query runner that simulates executor loss after each checkpoint, caching step and the query itself."""

    def with_executor_loss(func):
        def wrapper(*args, **kwargs):
            result = func(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    df = spark.range(0)
    for cls, method_name in ((type(df), "checkpoint"), (type(df.write), "save")):
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
    return lambda query: rows(with_executor_loss(query)(spark, odd_dir))


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(events.event_timeline, events.EVENT_TIMELINE_SQL, id="numbering"),
        pytest.param(
            audience.mirrored_user_groups,
            audience.MIRRORED_USER_GROUPS_SQL,
            id="iterating",
        ),
        pytest.param(
            stored.incremental_event_merge,
            stored.INCREMENTAL_EVENT_MERGE_SQL,
            id="committing",
        ),
    ],
)
def test_queries_tolerate_executor_loss(run_with_losses, odd_dir, query, sql):
    assert_same_rows(run_with_losses(query), run_sql(odd_dir, sql)[1])


def test_record_numbers_are_stable_after_executor_loss(run_with_losses, odd_dir):
    expected = [
        (r.index, *r.event)
        for r in brute_force.valid(brute_force.line_records(odd_dir))
    ]
    assert_same_rows(run_with_losses(records.typed_events), expected)
