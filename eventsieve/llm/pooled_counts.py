"""Aggregate counts of 64-bit hashes across senders and return to each sender the global totals for its hashes.

Each sender partitions its sorted hashes into shards by their leading bits and emits one compressed row per shard.
Responses contain only the totals, in request order. A hash is shuffled once per sender, regardless of its frequency.

With millions of shards, each row would hold a single hash, so fan-out is capped at a few hundred. If the resulting
shards are too large for one task, relays each merge a subset of a shard's rows and act as senders for the next level.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from eventsieve.llm import arrays
from eventsieve.llm.frames import stored

# Maximum number of additional hash prefix bits a sender partitions by at each level.
FAN_OUT_BITS = 9

REQUEST_SCHEMA = "shard BIGINT, sender BIGINT, steps BINARY, counts BINARY"
_REQUEST_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "sender": pa.int64(),
        "steps": pa.binary(),
        "counts": pa.binary(),
    }
)
_RESPONSE_SCHEMA = "shard BIGINT, sender BIGINT, counts BINARY, n_distinct BIGINT"


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd after grouping their bytes by significance (byte stream split)."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    return compress(
        bytes([downcast.itemsize])
        + downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.copy().data,
        1,
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into the smallest unsigned dtype that fits."""
    data = decompress(packed)
    return (
        np.column_stack(np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1))
        .view(f"u{data[0]}")
        .ravel()
    )


def initial_shard_bits(required_bits: int) -> int:
    """Return the first-level shard prefix length, given the ``required_bits`` for a shard to fit in one task."""
    return min(required_bits, FAN_OUT_BITS)


def build_requests(
    sender: int, hashes: np.ndarray, counts: np.ndarray, shard_bits: int
) -> pa.Table:
    """Build ``REQUEST_SCHEMA`` rows from a sender's distinct, sorted ``hashes``, sharded by leading ``shard_bits``."""
    shard_ids = hashes >> 64 - shard_bits
    requests = [
        {
            "shard": int(shard_ids[start]),
            "sender": sender,
            "steps": pack(np.diff(hashes[start:stop], prepend=np.uint64(0))),
            "counts": pack(counts[start:stop]),
        }
        for start, stop in pairwise(
            [*np.flatnonzero(arrays.run_start_mask(shard_ids)), len(shard_ids)]
        )
    ]
    return pa.Table.from_pylist(requests, _REQUEST_ARROW_SCHEMA)


def resolve_requests(
    requests: DataFrame, shard_bits: int, required_bits: int
) -> DataFrame:
    """Return one response row per request.

    ``requests`` are sharded by ``shard_bits`` leading bits; a shard fits in one task at ``required_bits``.
    Summing ``n_distinct`` over all responses gives the number of hashes with a nonzero total.
    """
    if shard_bits >= required_bits:
        return stored(
            requests.groupBy("shard").applyInArrow(_aggregate_counts, _RESPONSE_SCHEMA)
        )
    n_relays = 1 << required_bits - shard_bits
    next_bits = min(shard_bits + FAN_OUT_BITS, required_bits)
    relay_id = F.col("shard") * n_relays + F.pmod(F.xxhash64("sender"), F.lit(n_relays))
    by_relay = stored(requests.withColumn("relay", relay_id)).groupBy("relay")
    relay_requests = by_relay.applyInArrow(
        lambda rows: build_requests(
            rows["relay"][0].as_py(), *_merge_requests(rows)[:2], next_bits
        ),
        REQUEST_SCHEMA,
    )
    responses = resolve_requests(relay_requests, next_bits, required_bits).groupBy(
        "sender"
    )
    return stored(
        by_relay.cogroup(responses).applyInArrow(_relay_responses, _RESPONSE_SCHEMA)
    )


def extract_totals(answers: pa.Table) -> np.ndarray:
    """Return the totals from all responses to one sender, in the order of that sender's hashes."""
    return _concat_int64(map(unpack, answers.sort_by("shard")["counts"].to_pylist()))


def _concat_int64(chunks: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *chunks], dtype=np.int64)


def _merge_requests(
    requests: pa.Table, ascending: bool = True
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct hashes across all requests, their summed counts, and each request's indices into them."""
    request_hashes = [
        np.cumsum(unpack(deltas), dtype=np.uint64)
        for deltas in requests["steps"].to_pylist()
    ]
    codes, hashes = pd.factorize(np.concatenate(request_hashes), sort=ascending)
    totals = np.bincount(
        codes, _concat_int64(map(unpack, requests["counts"].to_pylist()))
    ).astype(np.int64)
    return (
        hashes,
        totals,
        np.split(codes, np.cumsum(list(map(len, request_hashes)))[:-1]),
    )


def _aggregate_counts(requests: pa.Table) -> pa.Table:
    _, totals, request_indices = _merge_requests(requests, ascending=False)
    return _build_responses(requests, request_indices, totals, np.count_nonzero(totals))


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        requests,
        _merge_requests(requests)[2],
        extract_totals(answers),
        answers["n_distinct"].to_numpy().sum(),
    )


def _build_responses(
    requests: pa.Table,
    request_indices: list[np.ndarray],
    totals: np.ndarray,
    n_distinct: int,
) -> pa.Table:
    counts = [pack(totals[indices]) for indices in request_indices]
    distinct_counts = [int(n_distinct)] + [0] * (len(request_indices) - 1)
    return pa.table(
        {
            "shard": requests["shard"],
            "sender": requests["sender"],
            "counts": counts,
            "n_distinct": distinct_counts,
        }
    )
