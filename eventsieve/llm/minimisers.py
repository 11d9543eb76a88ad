"""Partition the windows of a corpus into small independent buckets so that identical windows are colocated.

A window is a fixed number of consecutive units (bytes or words). Its minimiser is the smallest hash
among its shorter n-grams, so identical windows have the same minimiser. Consecutive windows that share a
minimiser form a *segment*, which is shuffled as one string. Three lossless steps keep the buckets small:

- Minimisers are counted first. A segment whose minimiser occurs once has no duplicates and is filtered out.
- Identical segments are aggregated into one row with a count before the shuffle.
- A skewed minimiser with too many distinct segments, such as at the boundary of a widely quoted passage, is
  repartitioned using longer n-grams. Eventually the n-gram is the whole window and all its segments are identical.

The caller supplies the algorithm that finds duplicates within a bucket.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from eventsieve.llm import arrays
from eventsieve.llm.frames import (
    digest,
    document_key,
    stored,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)

# Number of windows hashed at a time, chosen to keep the working arrays in the CPU cache.
_CHUNK_SIZE = 1 << 15
_PORTION_BYTES = 1 << 22
_SEGMENTS_PER_BATCH = 10_000
# Each repartitioning pass divides the number of candidate n-grams per window by this factor.
_NARROWING = 12

_SEGMENT_BOUNDS_SCHEMA = "key BINARY, minimiser BIGINT, seen_twice BOOLEAN, first INT, from_byte INT, to_byte INT"
_SEGMENTS_SCHEMA = (
    "key BINARY, copies BIGINT, minimiser BIGINT, first BIGINT, body BINARY"
)


class WindowStrategy(ABC):
    """Strategy for splitting text into units, finding repeated windows in a bucket, and removing them."""

    #: Spark schema of the struct returned by ``remove``.
    result_type: str
    #: Approximate number of segment bytes passed to each ``find_repeats`` call.
    bucket_bytes: int

    def __init__(self, length: int, run_length: int, max_pieces: int):
        if not 1 <= run_length <= length:
            raise ValueError(
                "A window needs at least one unit, and its minimiser cannot be longer than it."
            )
        self.length = length
        self.run_length = run_length
        self.max_pieces = max_pieces

    @abstractmethod
    def units(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, arrays.Words | None]:
        """Return an integer per unit, the text boundary offsets, and the unit positions (``None`` for bytes)."""

    @abstractmethod
    def pack(self, segment: bytes) -> bytes:
        """Return the canonical encoding shared by all segments with the same units."""

    @abstractmethod
    def find_repeats(self, segments: pa.Array, minimisers: np.ndarray) -> np.ndarray:
        """Flag each window of each segment that also occurs elsewhere. Segments are sorted by minimiser."""

    @abstractmethod
    def count_units(self, segments: pa.Array) -> np.ndarray:
        """Return the number of units in each packed segment."""

    @abstractmethod
    def remove(self, text: bytes, spans: list[tuple[int, int]]) -> tuple:
        """Remove the given unit spans from ``text`` and return a tuple matching ``result_type``."""


def remove_repeated_windows(docs: DataFrame, windows: WindowStrategy) -> DataFrame:
    """Apply ``windows.remove`` to the spans covered by repeated windows and add its result columns to ``docs``."""
    texts = docs.select(
        document_key().alias("key"),
        text_bytes().alias("body"),
        F.lit(1).cast("long").alias("copies"),
    )
    key_col = unique_column_name(docs, "key")
    runs_col = unique_column_name(docs, "runs")
    runs = _find_repeated_runs(texts, windows, windows.length - windows.run_length + 1)
    runs = stored(
        runs.groupBy("key")
        .agg(F.sort_array(F.collect_set(F.array("first", "last"))))
        .toDF(key_col, runs_col)
    )
    result_type = to_arrow_type(StructType.fromDDL(windows.result_type))

    @F.arrow_udf(windows.result_type)
    def remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
        spans = (
            _merge_runs_into_spans(doc_runs.as_py() or [], windows.length)
            for doc_runs in runs
        )
        return pa.array(
            map(windows.remove, (text.as_py() for text in texts), spans),
            result_type,
            size=len(texts),
        )

    docs_with_runs = docs.withColumn(key_col, document_key()).join(
        runs, key_col, "left"
    )
    return with_struct_fields(
        docs_with_runs, remove_spans(text_bytes(), runs_col)
    ).drop(key_col, runs_col)


def slices_outside_spans(
    units: Sequence, spans: list[tuple[int, int]]
) -> list[Sequence]:
    """Return the slices of ``units`` before, between and after the sorted ``spans``."""
    return [
        units[start:end]
        for start, end in batched([0, *chain.from_iterable(spans), len(units)], 2)
    ]


def _find_repeated_runs(
    texts: DataFrame, windows: WindowStrategy, choices: int
) -> DataFrame:
    """Return runs of repeated windows as ``key``, ``first`` and ``last``, using ``choices`` n-grams per window."""
    bounds = stored(
        texts.select("key", "body", "copies").mapInArrow(
            partial(_find_segment_bounds, windows, choices), _SEGMENT_BOUNDS_SCHEMA
        )
    )
    minimiser_flags = bounds.groupBy("minimiser").agg(
        F.expr("count(*) > 1 OR max(seen_twice) AS shared")
    )
    shared_minimisers = stored(minimiser_flags.where("shared").select("minimiser"))
    candidates = bounds.join(shared_minimisers, "minimiser", "left_semi").groupBy("key")
    candidates = stored(
        candidates.agg(
            F.collect_set(F.array("minimiser", "first", "from_byte", "to_byte")).alias(
                "cuts"
            )
        )
    )
    segments = stored(
        texts.join(candidates, "key").mapInArrow(
            partial(_extract_segments, windows), _SEGMENTS_SCHEMA
        )
    )

    distinct_segments = segments.groupBy("minimiser", "body").agg(
        F.sum("copies").alias("copies")
    )
    runs = stored(
        _search_segments(
            stored(distinct_segments.withColumn("key", digest(F.col("body")))),
            windows,
            choices,
        )
    )
    occurrences = segments.select("key", "first", digest(F.col("body"))).toDF(
        "home", "shift", "key"
    )
    return occurrences.join(runs, "key").selectExpr(
        "home AS key", "first + shift AS first", "last + shift AS last"
    )


def _search_segments(
    segments: DataFrame, windows: WindowStrategy, choices: int
) -> DataFrame:
    """Find runs of repeated windows in deduplicated segments, recursively repartitioning skewed minimisers."""

    def search(subset: DataFrame) -> DataFrame:
        buckets = subset.repartition("minimiser").sortWithinPartitions("minimiser")
        return buckets.mapInArrow(
            partial(_search_buckets, windows), "key BINARY, first BIGINT, last BIGINT"
        )

    if choices == 1:
        return search(segments)
    skewed_keys = stored(
        segments.groupBy("minimiser")
        .count()
        .where(F.col("count") > windows.max_pieces)
        .drop("count")
    )
    if skewed_keys.isEmpty():
        return search(segments)
    skewed_runs = _find_repeated_runs(
        segments.join(skewed_keys, "minimiser", "left_semi"),
        windows,
        choices // _NARROWING or 1,
    )
    return search(segments.join(skewed_keys, "minimiser", "left_anti")).unionByName(
        skewed_runs
    )


def _find_segment_bounds(
    windows: WindowStrategy, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment with its minimiser, first window index and byte range within its text."""
    for batch in arrays.split_batches(batches, "body", _PORTION_BYTES):
        units, offsets, words = windows.units(batch["body"])
        chunk_starts = range(0, len(units) - windows.length + 1, _CHUNK_SIZE)
        if not chunk_starts:
            continue
        # Also split segments where windows start or stop crossing a text boundary.
        boundaries = np.concatenate([offsets, offsets - windows.length + 1])
        chunk_segments = [
            _segment_chunk(units, start, boundaries, windows.length, choices)
            for start in chunk_starts
        ]
        minimiser, seen_twice, first, last = map(
            np.concatenate, zip(*chunk_segments, strict=True)
        )
        text_idx = np.searchsorted(offsets, first, "right") - 1
        seen_twice |= batch["copies"].to_numpy()[text_idx] > 1
        end = last + windows.length
        from_byte, to_byte = (
            (first, end)
            if words is None
            else (words.starts[first], words.ends[end - 1])
        )
        base_offset = arrays.lengths_to_offsets(arrays.byte_lengths(batch["body"]))[
            text_idx
        ]
        positions = np.array(
            [first - offsets[text_idx], from_byte - base_offset, to_byte - base_offset],
            np.int32,
        )
        names = ["key", "minimiser", "seen_twice", "first", "from_byte", "to_byte"]
        bounds = pa.record_batch(
            [
                batch["key"].take(text_idx),
                minimiser.view(np.int64),
                seen_twice,
                *positions,
            ],
            names=names,
        )
        yield bounds.filter(end <= offsets[text_idx + 1])


def _segment_chunk(
    units: np.ndarray, start: int, boundaries: np.ndarray, length: int, choices: int
) -> tuple:
    """Return each segment's minimiser, whether that repeats in this chunk, and its first and last window."""
    hashes = arrays.hash_ngrams(
        units[start : start + _CHUNK_SIZE + length - 1], length - choices + 1
    )
    min_hashes = _sliding_extreme(np.minimum, hashes, choices)

    is_run_start = arrays.run_start_mask(min_hashes)
    is_run_start[
        boundaries[(boundaries >= start) & (boundaries < start + len(min_hashes))]
        - start
    ] = True
    # Periodic text can keep the same minimiser indefinitely, so split long runs.
    run_starts = np.flatnonzero(is_run_start)
    run_idx, split_idx = arrays.expand_counts(
        -(-np.diff(run_starts, append=len(min_hashes)) // choices)
    )
    first = run_starts[run_idx] + split_idx * choices
    last = np.append(first[1:], len(min_hashes)) - 1

    # A window can repeat within a segment only if the minimiser occurs at two positions.
    selected_hashes = np.sort(
        hashes[
            hashes
            == _sliding_extreme(np.maximum, np.pad(min_hashes, choices - 1), choices)
        ]
    )
    minimisers = min_hashes[first]
    seen_twice = (
        np.searchsorted(selected_hashes, minimisers, "right")
        - np.searchsorted(selected_hashes, minimisers)
        > 1
    )
    return minimisers, seen_twice, first + start, last + start


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling minimum or maximum over ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


def _extract_segments(
    windows: WindowStrategy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (
        (
            row["key"],
            row["copies"],
            minimiser,
            first,
            windows.pack(row["body"][from_byte:to_byte]),
        )
        for batch in arrays.split_batches(batches, "body", _PORTION_BYTES)
        for row in batch.to_pylist()
        for minimiser, first, from_byte, to_byte in row["cuts"]
    )
    for rows in batched(segments, _SEGMENTS_PER_BATCH):
        columns = [pa.array(column) for column in zip(*rows, strict=True)]
        yield pa.record_batch(
            columns, names=["key", "copies", "minimiser", "first", "body"]
        )


def _search_buckets(
    windows: WindowStrategy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in _align_batches_to_buckets(batches):
        bucket_ids = (
            np.cumsum(arrays.run_start_mask(segments["minimiser"].to_numpy())) - 1
        )
        is_duplicate = segments["copies"].to_numpy() > 1
        window_counts = windows.count_units(segments["body"]) - windows.length + 1
        segment_idx, window_idx = arrays.expand_counts(window_counts)
        is_repeated = is_duplicate[segment_idx]

        # Skip buckets in which every segment is a duplicate, since all their windows are known to repeat.
        needs_search = np.isin(bucket_ids, bucket_ids[~is_duplicate])
        bucket_sizes = np.bincount(
            bucket_ids, arrays.byte_lengths(segments["body"]) * needs_search
        ).astype(np.int64)
        groups = arrays.slice_by_size(bucket_sizes, windows.bucket_bytes)
        groups = (
            segments.filter(
                needs_search & (bucket_ids >= group.start) & (bucket_ids < group.stop)
            )
            for group in groups
        )
        if repeat_masks := [
            windows.find_repeats(group["body"], group["minimiser"].to_numpy())
            for group in groups
            if len(group)
        ]:
            is_repeated[needs_search[segment_idx]] |= np.concatenate(repeat_masks)

        starts = np.flatnonzero(arrays.run_start_mask(is_repeated) | (window_idx == 0))
        ends = (np.append(starts[1:], len(window_idx)) - 1)[is_repeated[starts]]
        starts = starts[is_repeated[starts]]
        yield pa.record_batch(
            {
                "key": segments["key"].take(segment_idx[starts]),
                "first": window_idx[starts],
                "last": window_idx[ends],
            }
        )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by minimiser so that all segments with the same minimiser are in one batch."""
    pending = []
    for batch in arrays.split_batches(batches, "body", _PORTION_BYTES):
        batch = pa.concat_batches([*pending, batch])
        minimisers = batch["minimiser"].to_numpy()
        last_bucket_start = int(np.searchsorted(minimisers, minimisers[-1]))
        if last_bucket_start:
            yield batch[:last_bucket_start]
        pending = [batch[last_bucket_start:]]
    yield from pending


def _merge_runs_into_spans(runs: list[list[int]], length: int) -> list[tuple[int, int]]:
    """Merge sorted runs of windows into maximal half-open ``[start, end)`` spans of units."""
    spans = []
    for first, last in runs:
        if spans and first <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], last + length)
        else:
            spans.append((first, last + length))
    return spans
