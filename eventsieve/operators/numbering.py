"""Consecutive global row numbers without a single-partition window.

Rows are range-partitioned, sorted and checkpointed, which fixes the partition boundaries. Only one total
per partition is collected; a row's number is its partition's offset plus its position in the partition.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from eventsieve.functions.sql import exprs
from eventsieve.sources.scratch import checkpoint, materialize

# Offsets are broadcast for up to this many sources. Larger inputs use a shuffle join.
MAX_BROADCAST_SOURCES = 200_000

# monotonically_increasing_id() stores the row offset in this many low bits and the partition id above them.
_ROW_OFFSET_BITS = 33
_PARTITION_ID = f"int(shiftright(_sorted_id, {_ROW_OFFSET_BITS}))"
_ROW_OFFSET = f"(_sorted_id & {(1 << _ROW_OFFSET_BITS) - 1})"


def with_position(
    rows: DataFrame,
    order: Sequence[str],
    name: str = "position",
    refine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Sort the rows ascending by ``order`` and add a 1-based row number as ``name``.

    ``refine`` is a transform applied between sorting and numbering, where it is evenly distributed, runs
    only once and can reduce the checkpoint size. It may expand a row into several, but must preserve order.
    """
    sorted_df = _range_partition_and_sort(rows, order)
    sorted_df = _checkpoint_with_sorted_id(refine(sorted_df) if refine else sorted_df)
    partition_offset, _ = _partition_offsets(sorted_df, "1")
    return sorted_df.selectExpr(
        "* EXCEPT (_sorted_id)", f"{partition_offset} + {_ROW_OFFSET} + 1 AS {name}"
    )


def with_event_index(records: DataFrame, source: Sequence[str]) -> DataFrame:
    """Add a 1-based ``event_index``, ordered by ``source`` and then ``record_no``.

    ``record_no`` must be consecutive within a source, so that only the sources need sorting, not the
    records. ``records`` is read twice, so it should be materialized.
    """
    sizes = records.groupBy(*source).agg(
        *exprs("count(*) AS size", "max(record_no) AS last_no")
    )
    offsets = totals_before(sizes, source, "size").selectExpr(
        *source, "total_before + size - last_no AS shift"
    )
    return records.join(offsets, list(source)).selectExpr(
        "* EXCEPT (shift)", "record_no + shift AS event_index"
    )


def totals_before(rows: DataFrame, order: Sequence[str], weight: str) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``weight``. Small results get a broadcast hint."""
    sorted_df = _checkpoint_with_sorted_id(_range_partition_and_sort(rows, order))
    partition_offset, row_count = _partition_offsets(sorted_df, weight)
    running_total = f"{partition_offset} + sum({weight}) OVER (PARTITION BY {_PARTITION_ID} ORDER BY _sorted_id)"
    totals = sorted_df.selectExpr(
        "* EXCEPT (_sorted_id)", f"{running_total} - {weight} AS total_before"
    )
    return totals.hint("broadcast") if row_count <= MAX_BROADCAST_SOURCES else totals


def _range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    sort_keys = exprs(*order)
    return rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _checkpoint_with_sorted_id(sorted_df: DataFrame) -> DataFrame:
    return checkpoint(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _sorted_id")
    )


def _partition_offsets(sorted_df: DataFrame, weight: str) -> tuple[str, int]:
    """Return a SQL expression for the total ``weight`` of all preceding partitions, and the total row count."""
    totals = (
        sorted_df.groupBy(*exprs(_PARTITION_ID))
        .agg(*exprs(f"sum({weight})", "count(*)"))
        .collect()
    )
    weights = {partition_id: total for partition_id, total, _ in totals}
    offsets = list(
        accumulate(
            (
                weights.get(partition_id, 0)
                for partition_id in range(max(weights, default=0))
            ),
            initial=0,
        )
    )
    return f"bigint(array({', '.join(map(str, offsets))})[{_PARTITION_ID}])", sum(
        count for _, _, count in totals
    )
