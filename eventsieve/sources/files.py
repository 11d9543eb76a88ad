"""Read records from JSON event files of any size or name. Compression is detected by file extension.

Every record reader returns ``file_path``, ``block``, ``record_no`` and ``raw``. Sorting by the first three
restores the input order, and ``record_no`` is consecutive within a block.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventsieve.functions.splitting import decode_utf8
from eventsieve.functions.sql import exprs
from eventsieve.operators.records import split_into_records
from eventsieve.sources.large_files import split_at_braces, merge_at_record_boundaries
from eventsieve.sources.scratch import create_local_dataframe
from eventsieve.sources.sequential_files import (
    IS_COMPRESSED,
    hidden_files,
    read_segments,
)

FILE_BLOCK = ("file_path", "block")

# Files up to this size are read by a single task.
LARGE_FILE_BYTES = 32 << 20


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read records from JSON Lines files. Lines are parsed independently, so a malformed line cannot affect the next."""
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path", "_metadata.file_block_start AS block", "value AS content"
    )
    if hidden_uris := hidden_files(spark, path):
        lines_expr = rf"explode(split({decode_utf8('value')}, '[\r\n]')) AS content"
        segments = read_segments(_paths_to_dataframe(spark, hidden_uris), b"\n")
        lines = lines.unionByName(
            segments.selectExpr("file_path", "file_block_start AS block", lines_expr)
        )
    # A single task reads each block sequentially, so the IDs follow record order even if the task is retried.
    return extract_block_records(lines).selectExpr(
        *FILE_BLOCK, "monotonically_increasing_id() AS record_no", "raw"
    )


def read_json_objects(
    spark: SparkSession, path: str, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read records from JSON files in any layout: lines, arrays, pretty-printed or concatenated objects."""
    files = _read_visible_files(spark, path)
    hidden_uris = hidden_files(spark, path)
    is_large = f"file_size > {large_file_bytes}"
    blocks = files.filter(f"NOT {is_large} AND NOT {IS_COMPRESSED}").selectExpr(
        "file_path", "0L AS block", "content"
    )
    any_large, any_compressed = files.selectExpr(
        f"max({is_large})", f"max({IS_COMPRESSED})"
    ).first()
    segment_dfs = (
        [split_at_braces(spark, path).filter(f"{is_large} AND NOT {IS_COMPRESSED}")]
        if any_large
        else []
    )
    if any_compressed or hidden_uris:
        segment_dfs.append(read_segments(_sequential_files(files, hidden_uris), b"{"))
    if segment_dfs:
        blocks = blocks.unionByName(
            merge_at_record_boundaries(reduce(DataFrame.unionByName, segment_dfs))
        )
    return extract_block_records(blocks)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` and decompressed ``content`` of each file. The content must be under 2 GB."""
    files = _read_visible_files(spark, path)
    segments = read_segments(_sequential_files(files, hidden_files(spark, path)), b"{")
    sorted_values = "sort_array(collect_list(struct(file_block_start, string(value) AS value))).value"
    reassembled = segments.groupBy("file_path").agg(
        *exprs(f"binary(array_join({sorted_values}, '{{')) AS content")
    )
    return (
        files.filter(f"NOT {IS_COMPRESSED}")
        .select("file_path", "content")
        .unionByName(reassembled)
    )


def extract_block_records(blocks: DataFrame) -> DataFrame:
    """Decode the binary ``content`` of each block and split it into records."""
    return split_into_records(
        blocks.selectExpr(*FILE_BLOCK, f"{decode_utf8('content')} AS text"), "text"
    )


def _read_visible_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr("_metadata.file_path", "_metadata.file_size", "content")


def _paths_to_dataframe(spark: SparkSession, uris: list[str]) -> DataFrame:
    return create_local_dataframe(spark, [(uri,) for uri in uris], "file_path STRING")


def _sequential_files(files: DataFrame, hidden_uris: list[str]) -> DataFrame:
    return (
        files.filter(IS_COMPRESSED)
        .select("file_path")
        .unionByName(_paths_to_dataframe(files.sparkSession, hidden_uris))
    )
