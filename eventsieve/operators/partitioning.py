"""Repartitioning that keeps the data per task constant as the input grows."""

from math import ceil

from pyspark.sql import DataFrame

from eventsieve.sources.filesystem import get_file_size

# Roughly half a million events in a compressed table.
INPUT_BYTES_PER_TASK = 8 << 20


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, deriving the partition count from the size of its input files.

    By default, AQE coalesces partitions by compressed size, but narrow rows are many times larger in
    memory. A DataFrame with no input files falls back to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    input_bytes = sum(get_file_size(spark, uri) for uri in df.inputFiles())
    num_partitions = ceil(input_bytes / INPUT_BYTES_PER_TASK) or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
