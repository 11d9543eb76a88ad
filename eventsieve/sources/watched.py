"""Streaming file sources. Files must arrive in the folder atomically, for example by being moved in."""

import logging
from functools import reduce
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from eventsieve.operators.ordered import over
from eventsieve.operators.records import extract_payload_records
from eventsieve.sources.files import FILE_BLOCK, LARGE_FILE_BYTES, extract_block_records
from eventsieve.sources.filesystem import escape_glob
from eventsieve.sources.large_files import split_at_braces, merge_at_record_boundaries
from eventsieve.sources.scratch import materialize
from eventsieve.sources.sequential_files import (
    IS_COMPRESSED,
    hidden_files,
    read_segments,
)

log = logging.getLogger(__name__)

# Default maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 100_000

# Spark puts at most 32 files into a split, however small they are, so one task reads up to this many splits.
_SPLITS_PER_TASK = 64

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BINARY_FILE = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def read_table_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in ``folder``."""
    return _read_stream(spark, folder, "parquet", schema, files_per_batch)


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_path`` and ``content`` for each new file. ``content`` is null for large or compressed files."""
    files_df = _read_stream(spark, folder, "binaryFile", _BINARY_FILE, files_per_batch)
    files_df = files_df.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "content"
    )
    is_small_uncompressed = f"(file_size <= {LARGE_FILE_BYTES} AND NOT {IS_COMPRESSED})"
    deferred_df = files_df.filter(f"NOT {is_small_uncompressed}").selectExpr(
        "file_path", "binary(NULL) AS content"
    )
    return (
        files_df.filter(is_small_uncompressed)
        .select("file_path", "content")
        .unionByName(deferred_df)
    )


def coalesce_file_batch(files_df: DataFrame) -> DataFrame:
    """Coalesce a micro-batch from ``read_file_stream`` to reduce task scheduling overhead."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.coalesce(
        max(parallelism, ceil(files_df.rdd.getNumPartitions() / _SPLITS_PER_TASK))
    )


def warn_of_hidden_files(spark: SparkSession, folder: str) -> None:
    """Log a warning listing files that the stream skips because their names mark them as still being written."""
    if hidden_uris := hidden_files(spark, folder):
        log.warning(
            "Not read until renamed, as their names start with '_' or '.': %s",
            ", ".join(hidden_uris),
        )


def arrived_records(files_df: DataFrame) -> DataFrame:
    """Extract ``file_path``, ``record_no`` and ``raw`` from a cached micro-batch of ``read_file_stream``."""
    # Spark reads files in order of size, which skews most of the bytes into the first task.
    repartitioned_df = files_df.repartition(
        max(files_df.rdd.getNumPartitions(), 1), "file_path"
    )
    records_df = extract_payload_records(repartitioned_df, "file_path", "content")
    deferred_df = files_df.filter("content IS NULL")
    deferred_files = deferred_df.selectExpr("file_path", IS_COMPRESSED).collect()
    segment_dfs = []
    if large_paths := [
        escape_glob(unquote(uri))
        for uri, is_compressed in deferred_files
        if not is_compressed
    ]:
        segment_dfs.append(split_at_braces(files_df.sparkSession, large_paths))
    if len(large_paths) < len(deferred_files):
        segment_dfs.append(read_segments(deferred_df.filter(IS_COMPRESSED), b"{"))
    return (
        records_df.unionByName(
            _records_from_segments(reduce(DataFrame.unionByName, segment_dfs))
        )
        if deferred_files
        else records_df
    )


def _records_from_segments(segments_df: DataFrame) -> DataFrame:
    records_df = materialize(
        extract_block_records(merge_at_record_boundaries(segments_df))
    )
    offset_expr = f"sum(count) {over(('file_path',), 'block')} - count AS before"
    offsets_df = (
        records_df.groupBy(*FILE_BLOCK).count().selectExpr(*FILE_BLOCK, offset_expr)
    )
    return records_df.join(offsets_df, list(FILE_BLOCK)).selectExpr(
        "file_path", "before + record_no AS record_no", "raw"
    )


def _read_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    # Limit listing parallelism: by default, Spark starts a task per file in every batch just to look up its size.
    spark.conf.set(
        _LISTING_TASKS,
        spark.conf.get(
            _LISTING_TASKS, str(max(spark.sparkContext.defaultParallelism, 16))
        ),
    )
    # A file that is moved in keeps its modification time and must not be skipped as too old.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH).load(
        folder, file_format, schema
    )
