"""Benchmark decontamination: detect benchmark items in documents to keep evaluation data out of the training set.

1. Slide an item-sized window over each document, one word at a time, and compute a SimHash fingerprint per position.
2. Use multi-index hashing (Norouzi, Punjani and Fleet, 2012) to find all item fingerprints within the Hamming radius.
   At least one of the three bit blocks differs by at most a third of the radius, so all such variants are indexed.
3. Verify each candidate against the item with the exact weighted Jaccard similarity of their shingles.

Items of similar size share a window length, at least five sixths of their own, and are fingerprinted at their start,
middle and end, so a verbatim copy always matches at distance 0. SimHash features are word bigrams, so an edit flips
only a few bits. The search itself never shuffles or replicates the documents.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm import arrays
from eventsieve.llm.frames import (
    document_key,
    stored,
    text_or_empty,
    unique_column_name,
)

# The (bit offset, width) of each fingerprint block.
_BLOCKS = ((0, 21), (21, 21), (42, 22))
_WORD_BYTES = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])
_OTHER_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

_WINDOWS_PER_BATCH = 1 << 13
_PORTION_BYTES = 1 << 21
_MAX_CHARS_PER_PASS = 1 << 23

_MATCHES_SCHEMA = (
    "ARRAY<STRUCT<item_id: BIGINT, similarity: DOUBLE, first_word: BIGINT>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
)


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 8,
    pass_items: int = 2000,
) -> DataFrame:
    """Add ``contaminated`` and ``matches``: each ``item_id`` found, with its best ``similarity`` and ``first_word``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are case-insensitive runs of letters and digits.
    Each shingle occurrence is weighted by its byte length, which down-weights runs of short common words. Ties go to
    the earliest position. Null and empty texts are never flagged, and long texts are not truncated. Duplicate rows get
    the same result, and benchmark items are deduplicated. Items with fewer than ``shingle_words`` words never match.

    At most ``pass_items`` items are broadcast at a time; larger benchmarks take multiple passes with the same result.
    Additional passes materialize only their matches, which are joined back to the documents once.
    """
    if shingle_words < 2 or not 0 <= radius < 12:
        raise ValueError(
            "Shingles need at least 2 words, and the radius must be from 0 to 11 bits."
        )
    matches_cols = (
        _build_matches_column(docs_df, items, shingle_words, min_similarity, radius)
        for items in _iter_benchmark_batches(benchmark, pass_items)
    )
    annotated_df = docs_df.withColumn(
        "matches", next(matches_cols, F.array().cast(_MATCHES_SCHEMA))
    )
    if extra_match_dfs := [
        stored(_find_matches(docs_df, matches_col)) for matches_col in matches_cols
    ]:
        annotated_df = _merge_matches(
            annotated_df, reduce(DataFrame.union, extra_match_dfs)
        )
    return annotated_df.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs_df`` that ``find_contamination`` does not flag, unchanged."""
    annotated_df = find_contamination(
        docs_df.select(F.struct("*").alias("row"), "doc_id", "text"),
        benchmark,
        **options,
    )
    return annotated_df.filter("NOT contaminated").select("row.*")


class HammingIndex:
    """Multi-index hash table for finding a group's fingerprints within Hamming distance ``radius`` of a query."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for shift, width in _BLOCKS:
            bits = [1 << bit for bit in range(width)]
            flip_masks = [
                sum(subset)
                for count in range(radius // len(_BLOCKS) + 1)
                for subset in combinations(bits, count)
            ]
            values = (
                self._block(fingerprints, shift, width)[:, None] ^ np.array(flip_masks)
            ).ravel()
            fingerprint_ids = np.repeat(
                np.arange(len(fingerprints), dtype=np.int32), len(flip_masks)
            )
            # Bitmap prefilter with one bit per (value, group % 8), so most queries skip the binary search.
            bitmap = np.zeros(1 << width, np.uint8)
            np.bitwise_or.at(
                bitmap, values, (1 << groups % 8).astype(np.uint8)[fingerprint_ids]
            )
            keys = groups[fingerprint_ids] << width | values
            order = np.argsort(keys)
            self._tables.append((bitmap, keys[order], fingerprint_ids[order]))

    def within_radius(self, queries: np.ndarray, group: int) -> set[tuple[int, int]]:
        """Return the (query index, fingerprint index) pairs within the Hamming radius."""
        pairs = set()
        for (shift, width), (bitmap, keys, fingerprint_ids) in zip(
            _BLOCKS, self._tables, strict=True
        ):
            values = self._block(queries, shift, width)
            probe_ids = np.flatnonzero(bitmap.take(values) & 1 << group % 8 != 0)
            probe_keys = group << width | values[probe_ids]
            lower_bounds = np.searchsorted(keys, probe_keys)
            hits, offsets = arrays.expand_counts(
                np.searchsorted(keys, probe_keys, "right") - lower_bounds
            )
            query_ids = probe_ids[hits]
            candidate_ids = fingerprint_ids[lower_bounds[hits] + offsets]
            in_radius = (
                np.bitwise_count(queries[query_ids] ^ self._fingerprints[candidate_ids])
                <= self._radius
            )
            pairs.update(
                zip(
                    query_ids[in_radius].tolist(),
                    candidate_ids[in_radius].tolist(),
                    strict=True,
                )
            )
        return pairs

    @staticmethod
    def _block(fingerprints: np.ndarray, shift: int, width: int) -> np.ndarray:
        return (fingerprints >> shift & (1 << width) - 1).view(np.int64)


def window_fingerprints(hashes: np.ndarray, lengths: Sequence[int]) -> list[np.ndarray]:
    """Compute the SimHash of every sliding window for each word count in ``lengths``, which must be ascending.

    Prefix sums give each window's bit counts with one subtraction. Several counters are packed into each 64-bit
    integer: a prefix sum may overflow into the adjacent counter, but the difference over a window never does.
    """
    bigram_hashes = arrays.mix64(hashes[:-1] * arrays.GOLDEN_GAMMA + hashes[1:])
    counter_dtype = np.min_scalar_type(lengths[-1])
    fingerprints = [
        np.empty(max(len(hashes) - length + 1, 0), np.uint64) for length in lengths
    ]
    for start in range(0, len(fingerprints[0]), _WINDOWS_PER_BATCH):
        batch = np.append(
            np.uint64(0),
            bigram_hashes[start : start + _WINDOWS_PER_BATCH + lengths[-1]],
        )
        bits = np.unpackbits(batch.view(np.uint8)).astype(counter_dtype, copy=False)
        prefix_sums = np.cumsum(bits.view(np.uint64).reshape(len(batch), -1), axis=0)
        for length, output in zip(lengths, fingerprints, strict=True):
            chunk = output[start : start + _WINDOWS_PER_BATCH]
            n_bigrams = length - 1
            bit_counts = (
                (
                    prefix_sums[n_bigrams : n_bigrams + len(chunk)]
                    - prefix_sums[: len(chunk)]
                )
                .ravel()
                .view(counter_dtype)
            )
            chunk[:] = np.packbits(bit_counts > n_bigrams // 2).view(np.uint64)
    return fingerprints


class _BenchmarkMatcher:
    """Indexes one batch of benchmark items and matches documents against it."""

    def __init__(
        self,
        items: list[tuple[int, str]],
        shingle_words: int,
        min_similarity: float,
        radius: int,
    ):
        self._shingle_words = shingle_words
        self._min_similarity = min_similarity
        self._item_ids = [item_id for item_id, _ in items]
        self._words = _normalize_words([text for _, text in items])
        sizes = np.diff(self._words.offsets).tolist()
        hashes = arrays.hash_words(self._words)
        lengths = {
            item_idx: _window_length(size)
            for item_idx, size in enumerate(sizes)
            if size >= shingle_words
        }
        self._lengths = sorted(set(lengths.values()))
        self._windows, fingerprints, groups = [], [], []
        for item_idx, length in lengths.items():
            (item_fingerprints,) = window_fingerprints(
                hashes[
                    self._words.offsets[item_idx] : self._words.offsets[item_idx + 1]
                ],
                [length],
            )
            for offset in {0, len(item_fingerprints) // 2, len(item_fingerprints) - 1}:
                self._windows.append((item_idx, offset))
                fingerprints.append(item_fingerprints[offset])
                groups.append(self._lengths.index(length))
        self._index = HammingIndex(
            np.array(fingerprints, np.uint64), np.array(groups, np.int64), radius
        )

    def matches(self, texts: list[str]) -> list[list[tuple]]:
        words = _normalize_words(texts)
        results = [[] for _ in texts]
        for (text_idx, item_idx), starts in self._candidates(words).items():
            item_start, item_end = self._words.offsets[item_idx : item_idx + 2]
            item_shingles = self._shingles(self._words, item_start, item_end)
            best_similarity = 0.0
            best_pos = 0
            for start in sorted(starts):
                stop = min(start + item_end - item_start, words.offsets[text_idx + 1])
                start = max(start, words.offsets[text_idx])
                window_shingles = self._shingles(words, start, stop)
                if (
                    similarity := (item_shingles & window_shingles).total()
                    / (item_shingles | window_shingles).total()
                ) > best_similarity:
                    best_similarity = similarity
                    best_pos = start - words.offsets[text_idx]
                if best_similarity == 1:
                    break
            if best_similarity >= self._min_similarity:
                results[text_idx].append(
                    (self._item_ids[item_idx], best_similarity, best_pos)
                )
        return results

    def _candidates(self, words: arrays.Words) -> dict[tuple[int, int], set[int]]:
        """Map each (text index, item index) pair to the word offsets where the item may start."""
        candidates = defaultdict(set)
        hashes = arrays.hash_words(words)
        chunk_size = 16 * _WINDOWS_PER_BATCH
        for chunk_start in range(0, len(hashes) if self._lengths else 0, chunk_size):
            fingerprints = window_fingerprints(
                hashes[chunk_start : chunk_start + chunk_size + self._lengths[-1]],
                self._lengths,
            )
            for group, (length, queries) in enumerate(
                zip(self._lengths, fingerprints, strict=True)
            ):
                for pos, window_idx in self._index.within_radius(
                    queries[:chunk_size], group
                ):
                    item_idx, offset = self._windows[window_idx]
                    text_idx = (
                        int(np.searchsorted(words.offsets, chunk_start + pos, "right"))
                        - 1
                    )
                    if chunk_start + pos + length <= words.offsets[text_idx + 1]:
                        candidates[text_idx, item_idx].add(chunk_start + pos - offset)
        return candidates

    def _shingles(self, words: arrays.Words, start: int, stop: int) -> Counter:
        """Return the total weight of each shingle in the word range ``[start, stop)``."""
        bounds = zip(
            words.starts[start:stop].tolist(),
            words.ends[start:stop].tolist(),
            strict=True,
        )
        tokens = [words.data[begin:end].tobytes() for begin, end in bounds]
        weights = Counter()
        for i in range(len(tokens) - self._shingle_words + 1):
            shingle = b" ".join(tokens[i : i + self._shingle_words])
            weights[shingle] += len(shingle)
        return weights


def _window_length(size: int) -> int:
    """Round ``size`` down to a window length on a geometric scale that grows by about 20% per step."""
    length = 2
    while length + length // 5 + 1 <= size:
        length += length // 5 + 1
    return length


def _normalize_words(texts: list[str]) -> arrays.Words:
    casefolded = pa.array([text.casefold() for text in texts], pa.large_string())
    return arrays.find_words(
        pc.replace_substring_regex(casefolded, _OTHER_PUNCTUATION, " "), _WORD_BYTES
    )


def _iter_benchmark_batches(
    benchmark: DataFrame, pass_items: int
) -> Iterator[list[tuple[int, str]]]:
    """Yield distinct items in batches bounded by count and text size, collecting one partition at a time."""
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items, n_chars = [], 0
    for item_id, text in items_df.dropna(subset="text").distinct().toLocalIterator():
        items.append((item_id, text))
        n_chars += len(text)
        if len(items) == pass_items or n_chars >= _MAX_CHARS_PER_PASS:
            yield items
            items, n_chars = [], 0
    if items:
        yield items


def _find_matches(docs_df: DataFrame, matches_col: Column) -> DataFrame:
    """Return one row per ``match``, with its document's join ``key``."""
    return docs_df.withColumn("match", F.explode(matches_col)).select(
        document_key().alias("key"), "match"
    )


def _merge_matches(annotated_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    key_col = unique_column_name(annotated_df, "key")
    extra_col = unique_column_name(annotated_df, "more")
    grouped_df = stored(
        matches_df.groupBy("key").agg(F.collect_set("match")).toDF(key_col, extra_col)
    )
    joined_df = annotated_df.join(
        grouped_df, document_key() == grouped_df[key_col], "left"
    )
    return joined_df.withColumn(
        "matches", F.concat("matches", F.coalesce(extra_col, F.array()))
    ).drop(key_col, extra_col)


def _build_matches_column(
    docs_df: DataFrame, items: list[tuple[int, str]], *matcher_args: float
) -> Column:
    broadcast_items = docs_df.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(_MATCHES_SCHEMA)
    def match_benchmark_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _BenchmarkMatcher(broadcast_items.value, *matcher_args)
        for texts in batches:
            chunks = (
                texts[row_slice].to_pylist()
                for row_slice in arrays.slice_by_size(
                    arrays.byte_lengths(texts), _PORTION_BYTES
                )
            )
            yield pa.array(
                [matches for chunk in chunks for matches in matcher.matches(chunk)],
                pa.list_(_MATCH_ARROW_TYPE),
            )

    return match_benchmark_udf(F.make_valid_utf8(text_or_empty()))
