"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` collects a group's values in one task. Here a histogram first finds the
bins containing the target ranks, and only the distinct values in those bins are sorted. Values are
binned by square root, so neither step sorts more than O(sqrt(max value)) rows per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventsieve.functions.sql import exprs
from eventsieve.operators.ordered import over


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: str, **ranks: str
) -> DataFrame:
    """Return one row per group with the ``value`` at each of ``ranks``, ranked in ascending order.

    Each rank is a 1-based SQL expression that may reference the group size ``n``. The value must be an
    integer; neither it nor any key may be null.
    """
    bin_keys = [*keys, "bin"]
    binned = df.selectExpr(
        *keys,
        f"{value} AS value",
        f"bigint(signum({value}) * sqrt(abs({value}))) AS bin",
    )
    histogram = binned.groupBy(*bin_keys).count()
    cumulative_histogram = histogram.selectExpr(
        "*",
        f"sum(count) {over(keys, 'bin')} - count AS below",
        f"sum(count) {over(keys, 'bin', 'ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')} AS n",
    )
    contains_rank = " OR ".join(
        f"({rank} > below AND {rank} <= below + count)" for rank in ranks.values()
    )
    target_bins = cumulative_histogram.filter(contains_rank).selectExpr(
        *(f"{key} AS wanted_{key}" for key in bin_keys), "below", "n"
    )

    # A null-safe join adds no filters to its input, so both uses of it can reuse the upstream shuffles.
    join_condition = " AND ".join(f"{key} <=> wanted_{key}" for key in bin_keys)
    value_counts = (
        binned.join(target_bins, *exprs(join_condition))
        .groupBy(*bin_keys, "below", "n", "value")
        .count()
    )
    cumulative_counts = value_counts.selectExpr(
        "*", f"below + sum(count) {over(bin_keys, 'value')} AS reached"
    )
    rank_aggs = (
        f"min(IF(reached >= {rank}, value, NULL)) AS {name}"
        for name, rank in ranks.items()
    )
    return cumulative_counts.groupBy(*keys).agg(*exprs(*rank_aggs))


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return each group's median as ``name``, averaging the two middle values for even-sized groups."""
    middle_values = values_at_ranks(
        df, keys, value, lower="(n + 1) div 2", upper="n div 2 + 1"
    )
    return middle_values.selectExpr(*keys, f"(lower + upper) / 2 AS {name}")
