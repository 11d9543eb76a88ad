"""Tests for atomic multi-table commits and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from eventsieve import Store, Table
from eventsieve.sources import store as store_module
from eventsieve.sources.scratch import (
    checkpoint,
    create_local_dataframe,
    materialize,
    get_checkpoint_dir,
)
from tests.support import assert_same_rows, rows

PAIRS_SCHEMA = "name STRING, amount BIGINT"
LOG_TABLE = Table("log", PAIRS_SCHEMA)
LATEST_TABLE = Table("latest", PAIRS_SCHEMA, key=("name",))


def create_pairs_df(spark, *values):
    return create_local_dataframe(spark, values, PAIRS_SCHEMA)


def test_append_and_upsert_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    assert_same_rows(store.read(LOG_TABLE), [])
    batches = [[("a", 1), (None, 1)], [("a", 2), ("b", 2)], [(None, 3)], [], [("b", 4)]]
    for batch in batches:
        store.commit(
            add={
                LOG_TABLE: create_pairs_df(spark, *batch),
                LATEST_TABLE: create_pairs_df(spark, *batch),
            }
        )
    reopened = Store(spark, store.root)
    assert_same_rows(reopened.read(LATEST_TABLE), [("a", 2), (None, 3), ("b", 4)])
    assert_same_rows(reopened.read(LOG_TABLE), sum(batches, []))
    assert (
        len({path.rpartition("/")[0] for path in reopened.read(LOG_TABLE).inputFiles()})
        == 2
    )


def test_interrupted_commit_is_not_visible(spark, store, stop_before_commit):
    store.commit(add={LOG_TABLE: create_pairs_df(spark, ("a", 1))})
    stop_before_commit()
    with pytest.raises(InterruptedError):
        store.commit(
            add={LATEST_TABLE: create_pairs_df(spark, ("x", 9))},
            replace={LOG_TABLE: create_pairs_df(spark)},
            step="second",
        )
    reopened = Store(spark, store.root)
    reopened.commit(add={LOG_TABLE: create_pairs_df(spark, ("b", 2))})
    assert not reopened.has_applied("second")
    assert_same_rows(reopened.read(LOG_TABLE), [("a", 1), ("b", 2)])
    assert_same_rows(reopened.read(LATEST_TABLE), [])


def test_stale_writer_fails_without_affecting_committed_data(spark, store):
    Store(spark, store.root).commit(
        add={LOG_TABLE: create_pairs_df(spark, ("first", 1))}
    )
    with pytest.raises(FileExistsError):
        store.commit(add={LOG_TABLE: create_pairs_df(spark, ("second", 2))})
    assert_same_rows(Store(spark, store.root).read(LOG_TABLE), [("first", 1)])


@pytest.mark.parametrize("keep", [checkpoint, materialize])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_files = set(checkpoint_dir.rglob("part-*"))
    materialized_df = keep(spark.range(3).selectExpr("uuid() AS token"))
    assert set(checkpoint_dir.rglob("part-*")) - existing_files
    assert rows(materialized_df) == rows(materialized_df.select("token"))


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
