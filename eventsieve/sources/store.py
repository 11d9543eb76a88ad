"""Parquet tables with atomic multi-table commits.

A job step writes new folders, ``<table>/commit=<id>``, and then one small manifest that lists the
folders of every table. Readers use the latest manifest, so a partially written step is never
visible and can safely be retried. Nothing is ever overwritten.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventsieve.schema import column_names
from eventsieve.session import run_concurrently
from eventsieve.sources import filesystem
from eventsieve.sources.scratch import create_local_dataframe

# Tiered compaction: this many appends to a table are merged into one folder, this many of those into
# the next level, and so on. A stream can then commit for years and leave readers only a few dozen folders to list.
FOLDERS_PER_MERGE = 16

# Maps a table's folders, oldest first, to their compaction level.
_Folders = dict[str, int]


@dataclass(frozen=True)
class Table:
    """A table definition. If ``key`` is set, added rows are upserted on that key."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return column_names(self.schema)


class Store:
    """A snapshot of the tables under ``root``, as of the latest commit when the store was opened or last written.

    Streaming jobs pass the current micro-batch ID as ``batch``, which the next commit records.
    """

    def __init__(self, spark: SparkSession, root: str, batch: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._batch = batch
        #: The folders written by this instance.
        self.written: set[str] = set()
        self._number = self._newest_commit()
        self._manifest = {"folders": {}, "steps": [], "batch": -1}
        if self._number:
            self._manifest = self._read_manifest(self._number)

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._manifest["batch"]

    def has_applied(self, step: str) -> bool:
        """Return whether a commit has recorded ``step``."""
        return step in self._manifest["steps"]

    def has_table(self, table: Table) -> bool:
        """Return whether any commit has written ``table``."""
        return bool(self._folders(table))

    def listed_folders(self) -> set[str]:
        """Return the folders referenced by the current manifest."""
        return self._folders_in(self._manifest)

    def superseded_folders(self, keep_commits: int = 1) -> list[str]:
        """Return old folders that can be deleted because none of the last ``keep_commits`` commits references them."""
        retained_versions = range(max(self._number - keep_commits, 0) + 1, self._number)
        referenced = self.listed_folders().union(
            *(
                self._folders_in(self._read_manifest(version))
                for version in retained_versions
            )
        )
        paths = filesystem.list_matching_paths(self.spark, self.root, "*/commit=*-*")
        # A higher version belongs to a commit that is still in progress.
        candidates = (
            path
            for path in paths
            if int(path.rpartition("=")[2].partition("-")[0]) <= self._number
        )
        return sorted({f"{self.root}/{path}" for path in candidates} - referenced)

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        folders = self._folders(table)
        df = self._scan(table, folders)
        return (_filter_current_rows(df, table) if len(folders) > 1 else df).selectExpr(
            *table.columns
        )

    def commit(
        self,
        add: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
        step: str | None = None,
    ) -> None:
        """Atomically add rows to some tables, replace others, and record ``step`` as applied.

        Raises ``FileExistsError`` and leaves the tables unchanged if another job has committed concurrently.
        """
        version = self._number + 1
        commit_id = f"{version:010d}-{uuid4().hex[:8]}"
        pending_writes = dict(replace or {})
        folders = {table.name: {commit_id: 0} for table in pending_writes}
        for table, df in (add or {}).items():
            pending_writes[table], folders[table.name] = self._added(
                table, df, commit_id
            )
        run_concurrently(
            self.spark,
            *(
                partial(self._write, table, df, commit_id)
                for table, df in pending_writes.items()
            ),
        )

        manifest = {
            "folders": self._manifest["folders"] | folders,
            "steps": self._manifest["steps"] + ([step] if step else []),
            "batch": self.last_batch if self._batch is None else self._batch,
        }
        filesystem.publish_text(
            self.spark, self._manifest_path(version), json.dumps(manifest)
        )
        self._number, self._manifest = version, manifest

    def _added(
        self, table: Table, df: DataFrame, commit_id: str
    ) -> tuple[DataFrame, _Folders]:
        """Return the rows to write when adding ``df``, including any compacted rows, and the resulting folders."""
        retained, compacted, level = dict(self._folders(table)), {}, 0
        while list(retained.values()).count(level) >= FOLDERS_PER_MERGE - 1:
            compacted |= {
                name: retained.pop(name)
                for name in list(retained)
                if retained[name] == level
            }
            level += 1
        if compacted:
            new_df = df.selectExpr(*table.columns, f"'{commit_id}' AS commit")
            df = _filter_current_rows(
                self._scan(table, compacted).unionByName(new_df), table
            )
        return df, retained | {commit_id: level}

    def _folders(self, table: Table) -> _Folders:
        return self._manifest["folders"].get(table.name, {})

    def _scan(self, table: Table, folders: _Folders) -> DataFrame:
        schema = f"{table.schema}, commit STRING"
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        base_path = f"{self.root}/{table.name}"
        paths = (f"{base_path}/commit={commit_id}" for commit_id in folders)
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )

    def _write(self, table: Table, df: DataFrame, commit_id: str) -> None:
        df = df.selectExpr(*table.columns)
        if table.partition_by:
            # Rebalancing avoids small files while still splitting a partition that is too large for one task.
            df = df.hint("rebalance", table.partition_by)
        folder = f"{self.root}/{table.name}/commit={commit_id}"
        df.write.parquet(folder, partitionBy=table.partition_by)
        self.written.add(folder)

    def _folders_in(self, manifest: dict) -> set[str]:
        return {
            f"{self.root}/{name}/commit={commit_id}"
            for name, folders in manifest["folders"].items()
            for commit_id in folders
        }

    def _read_manifest(self, version: int) -> dict:
        return json.loads(
            filesystem.read_text(self.spark, self._manifest_path(version))
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _newest_commit(self) -> int:
        """Find the latest commit version by exponential search. Versions are contiguous, so no listing is needed."""
        latest_version, stride = 0, 1
        while stride:
            if filesystem.exists(
                self.spark, self._manifest_path(latest_version + stride)
            ):
                latest_version = latest_version + stride
                stride = stride * 2
            else:
                stride //= 2
        return latest_version


def _filter_current_rows(df: DataFrame, table: Table) -> DataFrame:
    """Keep the most recently committed row for each key, or all rows if the table has no key."""
    if not table.key:
        return df
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY commit DESC)"
    )
    return df.selectExpr("*", f"{row_number_expr} AS _age").filter("_age = 1")
