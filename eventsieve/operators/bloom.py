"""A distributed Bloom filter of events, stored as a table so it can scale beyond a single machine.

It is a split-block filter: an event hashes to one row of four 64-bit words and sets two bits in each.
The filter is built with an aggregation and probed with a join. At 16 events per row it takes 2.5 bytes
per event and has a false positive rate of about 1 in 700.
"""

from pyspark.sql import DataFrame

from eventsieve.functions.sql import exprs
from eventsieve.schema import EVENT_KEY

EVENTS_PER_BLOCK = 16

_WORDS = tuple(f"word_{index}" for index in range(4))
FILTER_SCHEMA = ", ".join(f"{column} BIGINT" for column in ("block", *_WORDS))


def required_block_count(events: DataFrame) -> int:
    """Estimate the number of blocks needed for ``events``, which may contain duplicates."""
    (n_distinct,) = events.selectExpr(
        f"approx_count_distinct({_hash(0)}, 0.03)"
    ).first()
    return n_distinct // EVENTS_PER_BLOCK + 1


def build_filter(events: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter from ``events``. Empty blocks are omitted."""
    return (
        _with_bit_masks(events, n_blocks)
        .groupBy("block")
        .agg(*exprs(*(f"bit_or(bits_{word}) AS {word}" for word in _WORDS)))
    )


def probe_filter(
    events: DataFrame, bloom_filter: DataFrame, n_blocks: int
) -> DataFrame:
    """Add the ``maybe_seen`` membership flag, which has occasional false positives but no false negatives."""
    all_bits_set = " AND ".join(
        f"({word} & bits_{word}) = bits_{word}" for word in _WORDS
    )
    probed = _with_bit_masks(events, n_blocks).join(bloom_filter, "block", "left")
    return probed.selectExpr(
        *events.columns, f"coalesce({all_bits_set}, false) AS maybe_seen"
    )


def _hash(seed: int) -> str:
    return f"xxhash64({seed}, {', '.join(EVENT_KEY)})"


def _with_bit_masks(events: DataFrame, n_blocks: int) -> DataFrame:
    def bit_mask(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(pattern, {6 * index}) & 63))"

    masks = (
        f"{bit_mask(2 * index)} | {bit_mask(2 * index + 1)} AS bits_{word}"
        for index, word in enumerate(_WORDS)
    )
    return events.selectExpr(
        "*", f"pmod({_hash(1)}, {n_blocks}L) AS block", f"{_hash(2)} AS pattern", *masks
    )
