"""Test that queries return the same columns and rows as their DuckDB reference SQL, where defined."""

import pytest

from eventsieve.plans import alerts, audience, events, stored, trends, visits
from tests.support import assert_same_rows, rows, run_sql

QUERIES = {
    name.removesuffix("_SQL").lower(): (module, sql)
    for module in (alerts, audience, events, stored, trends, visits)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}
ORDERED_QUERIES = {
    "session_summary",
    "distinct_users",
    "event_timeline",
    "user_timeline",
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    module, sql = QUERIES[name]
    columns, expected = run_sql(data_dir, sql)
    assert expected, "the tables must give the query something to find"
    result_df = getattr(module, name)(spark, data_dir)
    actual = rows(result_df)
    assert result_df.columns == columns
    assert_same_rows(actual, expected)
    if name in ORDERED_QUERIES:
        assert actual == sorted(actual)
