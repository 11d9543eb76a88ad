"""Mix sources to target weights with Sainte-Laguë apportionment, using only built-in Spark expressions.

Each source's documents are concatenated in a seeded order into a circular sequence of words, which is split into
fixed-length blocks. Each block of the mix (a "seat") is allocated to the source (a "party") with the highest quotient
``target / (2 * allocated blocks + 1)``. Increasing the total never reduces a source's allocation, so the cumulative
allocations at shard boundaries give integer quotas per shard, and every shard is close to the target proportions.
A source fills its quotas with consecutive blocks from a seeded start, so documents spanning those blocks stay intact.

Only the source table, which has one row per source, is processed in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.frames import (
    WORD,
    digest,
    document_key,
    stored,
    text_or_empty,
    unique_column_name,
    with_exclusive_prefix_sum,
)


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan and output rows for a weighted mix of sources."""

    #: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of the source) and ``taken`` for each input row.
    documents: DataFrame
    #: ``shard``, ``source`` and ``quota``: the number of blocks each source contributes to each shard.
    quotas: DataFrame
    #: ``shard``, ``source``, ``block``, ``doc_id``, ``first_word`` and ``n_words``: the document spans in each block.
    spans: DataFrame
    #: Input rows, once per time sampled. Texts are trimmed at the start and end of a source's sampled range.
    rows: DataFrame


def cycled_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources by code point, nulls last."""
    source_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn(
            "weight", F.lit(list(map(float, weights)))[source_idx % len(weights)]
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 128,
    shard_blocks: int = 1 << 15,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, using ``source`` and ``weight`` from ``weights``.

    Words are split on ASCII whitespace. Each source is read at most ``max_epochs`` times, and any shortfall is
    redistributed to the other sources by weight. Sources without a positive weight are not sampled.

    Null is treated as a regular source. Null and empty texts have no words and are never sampled. Long texts span
    multiple blocks. Duplicate rows count as separate documents. Quotient ties are broken by source name,
    nulls first. The plan is determined by the ids, texts, sources and seed, regardless of row order.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "Epochs, blocks and shards must have a size of at least 1, and the share cannot be negative."
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    doc_sizes = stored(
        docs.select(
            "doc_id",
            "source",
            _source_key().alias("party"),
            _source_document_key().alias("key"),
            word_count.alias("size"),
        )
    )
    doc_offsets = with_exclusive_prefix_sum(
        doc_sizes,
        "start",
        F.col("size"),
        "party",
        [F.xxhash64("key", F.lit(seed)), F.col("key")],
    )
    doc_offsets = stored(doc_offsets.withColumn("row", F.monotonically_increasing_id()))

    sources = stored(_compute_source_targets(doc_sizes, weights, share, max_epochs))
    quotas = stored(_apportion(sources, block_words, shard_blocks))
    doc_offsets = doc_offsets.join(sources.drop("source"), "party")
    blocks = quotas.filter("quota > 0").repartition("shard", "party")
    blocks = blocks.selectExpr(
        "party", "shard", "explode(sequence(seats - quota, seats - 1)) AS block"
    )
    # Force a sort-merge join: Spark would estimate the size of blocks from the small quotas table and broadcast it.
    spans = _split_into_blocks(doc_offsets, max_epochs, block_words, seed).join(
        blocks.hint("merge"), ["party", "block"]
    )
    spans = stored(spans)

    sampled_counts = spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_counts, "row", "left").fillna({"taken": 0})
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        quotas.select("shard", "source", "quota"),
        spans.select("shard", "source", "block", "doc_id", "first_word", "n_words"),
        _select_sampled_rows(docs, spans),
    )


def _source_key() -> Column:
    """Return a non-null join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def _source_document_key() -> Column:
    return digest(F.concat(document_key(), _source_key().cast("binary")))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, capped at its capacity.

    Sources are exhausted in order of size divided by weight. Assuming the first k are exhausted gives a candidate
    level for each k, and the correct level is the maximum of these.
    """
    weights = weights.groupBy(_source_key().alias("party")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("party", "source")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "party", "left")
    )
    sources = sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    ratio_asc_window = Window.orderBy(
        F.try_divide("source_size", "weight").asc_nulls_last(), "party"
    )
    capacity = F.col("source_size") * float(max_epochs)
    total_target = F.sum("source_size").over(Window.partitionBy()) * float(share)
    preceding_capacity = (
        F.sum(capacity).over(ratio_asc_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    ratio_desc_window = Window.orderBy(
        F.try_divide("source_size", "weight").desc_nulls_first(), F.desc("party")
    )
    levels = sources.withColumn(
        "level",
        F.try_divide(
            total_target - preceding_capacity, F.sum("weight").over(ratio_desc_window)
        ),
    )
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return levels.select(
        "party",
        "source",
        "source_size",
        F.least(capacity, level * F.col("weight")).alias("target"),
    )


def _apportion(sources: DataFrame, block_words: int, shard_blocks: int) -> DataFrame:
    """Compute cumulative (``seats``) and incremental (``quota``) block counts for each shard and source.

    Rounding changes each source's allocation by at most half a block. With n sources, blocks allocated at a total
    n smaller are therefore guaranteed, those not allocated at a total n larger are ruled out, and only the rest
    need ranking.
    """
    active_sources = sources.filter("target > 0").selectExpr(
        "party",
        "source",
        "target",
        "target / sum(target) OVER () AS part",
        "count(*) OVER () AS parties",
        f"bigint(round(sum(target) OVER () / {block_words})) AS blocks",
    )
    shards = active_sources.filter("blocks > 0").repartition("party")
    shards = shards.selectExpr(
        "*", f"explode(sequence(0, (blocks - 1) DIV {shard_blocks})) AS shard"
    )
    bounds = shards.selectExpr(
        "*", f"least(blocks, (shard + 1) * {shard_blocks}) AS house"
    )
    bounds = bounds.selectExpr(
        "*", "greatest(0, floor(part * (house - parties) + 0.5)) AS safe"
    )
    bounds = bounds.selectExpr(
        "*", "house - sum(safe) OVER (PARTITION BY shard) AS vacant"
    )
    candidates = bounds.selectExpr(
        "*",
        "explode(sequence(safe + 1, floor(part * (house + parties) + 0.5) + 1)) AS seat",
    )
    rank_sql = "row_number() OVER (PARTITION BY shard ORDER BY target / (2 * seat - 1) DESC, party)"
    candidates = candidates.selectExpr(
        "shard", "party", "source", "safe", f"{rank_sql} <= vacant AS won"
    )
    allocations = candidates.groupBy("shard", "party", "source").agg(
        F.expr("max(safe) + count_if(won) AS seats")
    )
    return allocations.selectExpr(
        "*",
        "seats - lag(seats, 1, 0) OVER (PARTITION BY party ORDER BY shard) AS quota",
    )


def _split_into_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split documents into per-block spans across all epochs, numbering blocks from a seeded start."""
    origin_sql = f"pmod(xxhash64(party, {seed}), (source_size - 1) DIV {block_words} + 1) * {block_words}"
    # Epoch -1 (the ``lap`` column) covers the tail of the document in which the first block starts.
    epochs = doc_offsets.filter("size > 0").selectExpr(
        "*", f"explode(sequence(-1, {max_epochs - 1})) AS lap"
    )
    epochs = epochs.selectExpr(
        "*", f"pmod(start - {origin_sql}, source_size) + lap * source_size AS place"
    )
    epochs = epochs.selectExpr(
        "*",
        "greatest(place, 0) AS low",
        f"least(place + size, {max_epochs} * source_size) AS high",
    )
    blocks_sql = f"explode(sequence(low DIV {block_words}, (high - 1) DIV {block_words})) AS block"
    start_sql = f"greatest(low, block * {block_words})"
    end_sql = f"least(high, (block + 1) * {block_words})"
    columns = "row", "key", "doc_id", "party", "source", "size", "lap", "block"
    spans = epochs.filter("low < high").selectExpr("*", blocks_sql)
    return spans.selectExpr(
        *columns,
        f"{start_sql} - place AS first_word",
        f"{end_sql} - {start_sql} AS n_words",
    )


def _select_sampled_rows(docs: DataFrame, spans: DataFrame) -> DataFrame:
    key_col = unique_column_name(docs, "key")
    slice_col = unique_column_name(docs, "cut")
    slice_sql = "struct(int(min(first_word)) + 1 AS first, int(sum(n_words)) AS words)"
    samples = spans.groupBy("row", "key", "size", "lap").agg(
        F.expr(f"IF(sum(n_words) < size, {slice_sql}, NULL) AS cut")
    )
    samples = samples.select("key", "cut").toDF(key_col, slice_col)
    words = F.regexp_extract_all("text", F.lit(WORD + r"\s*"), 0)
    sliced_text = F.array_join(
        F.slice(words, F.col(slice_col)["first"], F.col(slice_col)["words"]), ""
    )
    sampled_docs = (
        docs.withColumn(key_col, _source_document_key())
        .dropDuplicates([key_col])
        .join(samples, key_col)
    )
    return sampled_docs.withColumn(
        "text", F.when(F.isnull(slice_col), F.col("text")).otherwise(sliced_text)
    ).drop(key_col, slice_col)
