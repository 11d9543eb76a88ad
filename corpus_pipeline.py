"""Training corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and sharding.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``
and ``benchmark`` tables. Each stage receives the full output of the previous one, and all but the last preserve the
input columns. Handling of nulls, empty and long texts, ties and duplicate rows is documented on each stage's
operator. Extra columns pass through, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm import quality, queries
from eventsieve.llm.decontamination import drop_contaminated
from eventsieve.llm.frames import read_table, repartition_if_small, stored
from eventsieve.llm.sharding import assign_shards
from eventsieve.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return quality.filter_by_policy(repartition_if_small(docs), quality.STANDARD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(
        repartition_if_small(docs), queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to meet its target. At most two rows per source are truncated."""
    mixed_df = queries.standard_mix(docs).rows
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot``."""
    return assign_shards(docs, queries.SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
