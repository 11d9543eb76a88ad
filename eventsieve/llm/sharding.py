"""Assign documents to shards of roughly equal size with longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must be colocated are processed largest first, and a min-heap assigns each to the least-loaded
shard. Groups are divided into size tiers. The first tier has a bounded number of groups, so it uses a single heap.
Later tiers are split into parallel batches, each filling its share of every shard's remaining capacity. With one
batch per tier, the result is identical to sequential LPT.
"""

import heapq
from functools import reduce
from itertools import pairwise
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.frames import (
    DIGEST_BYTES,
    digest,
    stored,
    text_bytes,
    unique_column_name,
    with_exclusive_prefix_sum,
)

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def assign_shards(
    docs: DataFrame,
    shards: int = 40,
    together: Column | None = None,
    lot_groups: int = 50_000,
) -> DataFrame:
    """Add ``size`` (text bytes plus record overhead), ``shard`` and ``slot`` (contiguous from 0 within each shard).

    Rows with the same ``together`` value (default: the text) share a shard, even if that causes skew. Null and
    empty values form one group. Duplicate rows get consecutive slots. Ties in group size are broken by digest,
    and slots are ordered by a hash of id and group, so each shard has a deterministic, pseudorandom order.

    ``lot_groups`` is the approximate maximum number of groups scheduled per task.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    group_value = (
        text_bytes()
        if together is None
        else F.coalesce(together.cast("string"), F.lit(""))
    )
    # Salt the group digest with the document id to spread the join for one group across many tasks.
    join_key = F.concat(
        digest(group_value),
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"),
    )
    size = F.octet_length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES
    members = docs.groupBy(join_key.alias("key")).agg(
        F.sum(size).alias("load"), F.count("*").alias("rows")
    )
    members = stored(members).withColumn("group", F.substring("key", 1, DIGEST_BYTES))

    groups = stored(members.groupBy("group").agg(F.sum("load").alias("load")))
    assignments = stored(
        members.join(_schedule_groups(groups, shards, lot_groups), "group").select(
            "key", "rows", "shard"
        )
    )
    slots = with_exclusive_prefix_sum(
        assignments, "slot", F.col("rows"), "shard", [F.xxhash64("key"), F.col("key")]
    )

    key_col = unique_column_name(docs, "key")
    slots = stored(slots.select(F.col("key").alias(key_col), "shard", "slot"))
    sharded_docs = (
        docs.withColumns({key_col: join_key, "size": size})
        .drop("shard", "slot")
        .join(slots, key_col)
    )
    duplicate_offset = (
        F.row_number().over(Window.partitionBy(key_col).orderBy("size")) - 1
    )
    return sharded_docs.withColumn("slot", F.col("slot") + duplicate_offset).drop(
        key_col
    )


def write_shards(
    sharded_docs: DataFrame, path: str, file_bytes: int = 256 << 20
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Each task writes a range of slots with about ``file_bytes`` of text, so no task has to hold a whole shard.
    Files within a shard are ordered by the part numbers in their names.
    """
    total_bytes = sharded_docs.agg(F.sum("size")).first()[0] or 0
    partitioned = sharded_docs.repartitionByRange(
        total_bytes // file_bytes + 1, "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _schedule_groups(groups: DataFrame, shards: int, lot_groups: int) -> DataFrame:
    """Map each ``group`` to a ``shard``, sizing tiers so no group exceeds a quarter of a batch's share of a shard."""
    n_groups, total_load = groups.agg(
        F.count("*"), F.coalesce(F.sum("load"), F.lit(0))
    ).first()
    # Fewer than n groups can each exceed 1/n of the total load.
    bounds, max_groups = [total_load], lot_groups
    while max_groups < n_groups:
        bounds.append(total_load // max_groups)
        max_groups *= max(lot_groups // (4 * shards), 2)

    shard_loads, tiers = [0] * shards, []
    for upper, lower in pairwise([*bounds, 0]):
        tier = groups.filter(F.col("load").between(lower + 1, upper))
        tiers.append(
            stored(
                _assign_groups_to_shards(
                    tier, shard_loads, max(ceil(tier.count() / lot_groups), 1)
                )
            )
        )
        tier_loads = dict(tiers[-1].groupBy("shard").sum("load").collect())
        shard_loads = [
            load + tier_loads.get(shard, 0) for shard, load in enumerate(shard_loads)
        ]
    return reduce(DataFrame.union, tiers).select("group", "shard")


def _assign_groups_to_shards(
    groups: DataFrame, shard_loads: list[int], n_batches: int
) -> DataFrame:
    """Add ``shard`` to ``groups``. Each batch scales its loads by ``n_batches``, assuming the others are similar."""

    def assign_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("load", "descending"), ("group", "ascending")])
        # Rotate the tie-break order per batch so that leftover load does not accumulate on one shard.
        batch_id = batch["lot"][0].as_py()
        heap = sorted(
            (load, (shard + batch_id) % len(shard_loads), shard)
            for shard, load in enumerate(shard_loads)
        )
        shard_ids = []
        for group_load in batch["load"].to_pylist():
            load, tiebreaker, shard = heap[0]
            heapq.heapreplace(heap, (load + group_load * n_batches, tiebreaker, shard))
            shard_ids.append(shard)
        return batch.drop_columns("lot").append_column(
            "shard", pa.array(shard_ids, pa.int32())
        )

    batched_groups = groups.withColumn(
        "lot", F.pmod(F.xxhash64("group"), F.lit(n_batches))
    )
    return batched_groups.groupBy("lot").applyInArrow(
        assign_batch, "group BINARY, load BIGINT, shard INT"
    )
