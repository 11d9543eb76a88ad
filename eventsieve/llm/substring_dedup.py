"""Word-level substring deduplication using super-k-mer partitioning.

As in k-mer counters (Deorowicz et al., "KMC 2", 2015), consecutive windows that share a minimiser are shuffled
to its bucket as a single packed string. Each bucket dictionary-encodes its words, then unpacks and sorts the
windows to find duplicates. Hashes are used only for bucketing; matches are exact comparisons of the words.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm import arrays
from eventsieve.llm.minimisers import (
    WindowStrategy,
    slices_outside_spans,
    remove_repeated_windows,
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, max_pieces: int = 2000
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``, ``removed``
    (maximal word spans, as ``start`` and exclusive ``end``) and ``kept``, the remaining words joined by spaces.

    All occurrences are removed, so both copies of a duplicate row are emptied. Occurrences may overlap but never
    cross document boundaries. Nothing is removed from null, empty or short texts; long texts are searched in full.

    ``max_pieces`` limits the distinct strings per minimiser in a task and does not affect the result.
    """
    strategy = _WordWindows(window_words, (window_words + 2) // 3, max_pieces)
    return remove_repeated_windows(docs, strategy).withColumn(
        "kept", F.col("kept").cast("string")
    )


class _WordWindows(WindowStrategy):
    result_type = "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
    bucket_bytes = 1 << 18

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, arrays.Words]:
        words = arrays.find_words(texts)
        return arrays.hash_words(words), words.offsets, words

    def pack(self, piece: bytes) -> bytes:
        return b" ".join(piece.split())

    def count_units(self, pieces: pa.Array) -> np.ndarray:
        return pc.count_substring(pieces, " ").to_numpy() + 1

    def find_repeats(self, pieces: pa.Array, minimisers: np.ndarray) -> np.ndarray:
        words = pc.split_pattern(pieces, " ")
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        offsets = words.offsets.to_numpy()
        piece_indices, window_offsets = arrays.expand_counts(
            np.diff(offsets) - self.length + 1
        )
        windows = sliding_window_view(word_ids, self.length)[
            offsets[piece_indices] + window_offsets
        ]
        window_keys = windows.view(f"V{self.length * word_ids.itemsize}").ravel()
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse] > 1

    def remove(self, text: bytes, spans: list[tuple[int, int]]) -> tuple:
        words = text.split()
        remaining_words = list(chain.from_iterable(slices_outside_spans(words, spans)))
        return (
            len(words),
            len(words) - len(remaining_words),
            spans,
            b" ".join(remaining_words),
        )
