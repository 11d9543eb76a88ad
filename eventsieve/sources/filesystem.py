"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote, unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle by value so ``to_pyarrow_uri`` can run on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, normalised URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_pyarrow_uri(qualified_path: str) -> str:
    """Convert a path returned by ``qualify_path`` to a PyArrow-compatible URI."""
    return re.sub("^s3a:", "s3:", quote(qualified_path, safe=":/@"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of the file at ``uri``, a percent-encoded URI as reported by Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def contains_only(spark: SparkSession, path: str, names: str) -> bool:
    """Return whether ``path`` is missing or is a directory whose entries all match the glob ``names``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    if not fs.getFileStatus(hadoop_path).isDirectory():
        return False
    matches = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(names)
    )
    return len(matches) == len(fs.listStatus(hadoop_path))


def list_matching_paths(spark: SparkSession, folder: str, names: str) -> list[str]:
    """List the paths under ``folder`` that match the glob ``names``, relative to ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{names}")
    depth = names.count("/") + 1
    return [
        "/".join(status.getPath().toString().split("/")[-depth:])
        for status in fs.globStatus(hadoop_path) or ()
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find_files_by_segment_prefix(
    spark: SparkSession, glob: str, initials: str, unless: re.Pattern
) -> list[str]:
    """Return the URIs of files at or under ``glob`` with a path segment starting with a character in ``initials``.

    Files with a path segment matching ``unless`` are excluded. Hadoop filters one directory level at a time,
    so the other files are never passed to Python.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, glob)

    def walk_files(status: JavaObject) -> Iterator[str]:
        if unless.fullmatch(status.getPath().getName()):
            return
        if not status.isDirectory():
            yield _resolve_hadoop_path(spark, status.getPath().toString())[
                1
            ].toUri().toString()
            return
        for entry in fs.listStatus(status.getPath()):
            yield from walk_files(entry)

    prefix_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(f"[{initials}]*")
    direct_matches = (
        status
        for status in fs.globStatus(hadoop_path, prefix_filter) or ()
        if not status.isDirectory()
    )
    uris = {uri for status in direct_matches for uri in walk_files(status)}
    depth = 1
    while depth == 1 or fs.globStatus(hadoop_path.suffix("/*" * depth)):
        for status in (
            fs.globStatus(hadoop_path.suffix("/*" * depth), prefix_filter) or ()
        ):
            if not any(
                map(unless.fullmatch, status.getPath().toString().split("/")[-depth:])
            ):
                uris.update(walk_files(status))
        depth += 1
    return sorted(uris)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/intermediate-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named directory that the caller created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
