"""Test that every query handles empty input tables."""

import pytest

from eventsieve.plans.catalog import MODULES, discover_queries
from tests.support import rows, write_tables

QUERIES = discover_queries(*MODULES)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(spark, empty_dir, name):
    actual = rows(QUERIES[name](spark, empty_dir))
    if name == "run_stats":
        assert actual == [(0, 0, 0, 0, 0)]
    elif name == "trend_forecast":
        assert [row[2:] for row in actual] == [(0, 0)] * 672
    else:
        assert actual == []
