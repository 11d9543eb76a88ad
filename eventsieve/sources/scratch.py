"""Store intermediate results so that they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventsieve.session import default_settings
from eventsieve.sources.filesystem import make_temporary_folder, remove_own_folder

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets its own, until it ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = make_temporary_folder(spark, tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no configured output path."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``, preserving its partitioning and ordering."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, enabling column pruning, predicate pushdown and size estimates."""
    spark = frame.sparkSession
    path = make_temporary_folder(spark, get_checkpoint_dir(spark))
    _scoped_paths.get([]).append(path)
    frame.write.mode("append").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables written by ``materialize`` in a ``with`` block on block exit instead of application exit."""
    token = _scoped_paths.set(created_paths := [])
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            remove_own_folder(spark, path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    # Without this setting, AQE cannot coalesce small partitions or split skewed ones in a cached DataFrame.
    with default_settings(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist()
    try:
        frame.write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer and that needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
