"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventsieve.session import settings
from eventsieve.sources.filesystem import to_pyarrow_uri, qualify_path
from eventsieve.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16

# Prefix sums split each group into 2**12 buckets, so that no task holds a whole group.
_BUCKET_BITS = 12

# A table of up to this many rows is often a single row group, which only one task can read.
_SMALL_TABLE_ROWS = 20_000

_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large tables are left unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if df.offset(_SMALL_TABLE_ROWS).isEmpty() else df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def digest(value: Column) -> Column:
    """Return the first 128 bits of a value's SHA-256 hash, for use as a join key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, DIGEST_BYTES)


def document_key() -> Column:
    """Build a join key that distinguishes documents with duplicate ids and avoids skew from duplicate texts."""
    return digest(
        F.concat_ws(
            " ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), text_or_empty()
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing columns of the same name."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up shuffle files that are no longer needed."""
    with settings(df.sparkSession, _WRITE_CONF):
        return materialize(df)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a fully qualified URI that pyarrow can open from any executor."""
    return to_pyarrow_uri(qualify_path(spark, path))


def with_exclusive_prefix_sum(
    df: DataFrame, name: str, weight: Column, group_col: str, order: Sequence[Column]
) -> DataFrame:
    """Add column ``name`` with the sum of ``weight`` over the preceding rows in the same group.

    The first ``order`` column must be a 64-bit hash. Its leading bits split each group into evenly sized buckets,
    which are summed independently and offset by the totals of earlier buckets. ``group_col`` must not contain nulls.
    """
    bucket_col = unique_column_name(df, "stretch")
    offset_col = unique_column_name(df, "before_stretch")
    df = df.withColumn(bucket_col, F.shiftright(order[0], 64 - _BUCKET_BITS))
    totals_df = df.groupBy(group_col, bucket_col).agg(F.sum(weight).alias(offset_col))
    offsets_df = totals_df.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(group_col).orderBy(bucket_col))
        - F.col(offset_col),
    )
    running_window = (
        Window.partitionBy(group_col, bucket_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col(offset_col) + F.sum(weight).over(running_window) - weight
    return (
        df.join(offsets_df, [group_col, bucket_col])
        .withColumn(name, prefix_sum)
        .drop(bucket_col, offset_col)
    )
