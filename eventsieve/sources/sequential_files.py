"""Sequential reads, one task per file, for compressed files and hidden files that Spark's readers skip.

Spark ignores files and folders whose names start with ``_`` or ``.``, even when given their explicit paths. They
may still contain events, so this module finds them and opens them with pyarrow.
"""

import re
import sys
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from eventsieve.functions.sql import quote
from eventsieve.sources.filesystem import to_pyarrow_uri, find_files_by_segment_prefix

# Lets the task functions below run on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File extensions that Spark treats as compressed, mapped to codec names where pyarrow supports them.
_CODECS = {"gz": "gzip", "gzip": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}
_OTHER_CODECS = ("deflate", "lz4", "snappy")
IS_COMPRESSED = (
    "(file_path RLIKE "
    + quote(rf"(?i)\.({'|'.join([*_CODECS, *_OTHER_CODECS])})\z")
    + ")"
)

# Hadoop and Spark metadata files, and staging folders for output that is still being written.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc"
)

_CHUNK_BYTES = 1 << 20


def hidden_files(spark: SparkSession, path: str) -> list[str]:
    """Return the URIs of hidden files that Spark would skip in a file, folder or glob, excluding metadata files."""
    return find_files_by_segment_prefix(spark, path, "_.", _METADATA_FILE_PATTERN)


def read_segments(files_df: DataFrame, separator: bytes) -> DataFrame:
    """Read each ``file_path`` in segments of about 1 MB, split at a ``separator`` that is dropped at each boundary.

    Returns ``file_path``, ``file_block_start``, the bytes in ``value`` and a null ``file_size``.
    """
    paths_df = files_df.select("file_path").repartition(
        files_df.sparkSession.sparkContext.defaultParallelism * 4
    )
    segments_df = paths_df.mapInArrow(
        partial(_read_segment_batches, separator),
        "file_path STRING, file_block_start BIGINT, value BINARY",
    )
    return segments_df.selectExpr("*", "bigint(NULL) AS file_size")


def _read_segment_batches(
    separator: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        offset = 0
        for segment in _iter_segments(uri, separator):
            yield pa.record_batch(
                {"file_path": [uri], "file_block_start": [offset], "value": [segment]}
            )
            offset += len(segment) + len(separator)


def _iter_segments(uri: str, separator: bytes) -> Iterator[bytes]:
    extension = uri.rpartition(".")[2].lower()
    if extension in _OTHER_CODECS:
        raise ValueError(
            f"{uri} cannot be read in this layout; decompress it, or use gzip, bzip2 or zstd."
        )
    fs, path = FileSystem.from_uri(to_pyarrow_uri(unquote(uri)))
    with fs.open_input_stream(path, compression=_CODECS.get(extension)) as stream:
        buffer = []
        while chunk := stream.read(_CHUNK_BYTES):
            before, found, after = chunk.rpartition(separator)
            if found:
                yield b"".join([*buffer, before])
                buffer = []
            buffer.append(after)
    yield b"".join(buffer)
