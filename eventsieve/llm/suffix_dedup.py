"""Byte-level substring deduplication using suffix arrays.

Building one suffix array for the whole corpus would take one step per byte of the longest document and could
not be distributed. Instead, the corpus is partitioned by minimiser into collections of short pieces without
losing any duplicates. Each collection gets its own Burrows-Wheeler transform, suffix array and longest common
prefix (LCP) array. A substring repeats if and only if its suffix has an LCP of at least the substring's length
with an adjacent suffix in sorted order.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventsieve.llm import arrays
from eventsieve.llm.collection_bwt import MAX_STRING_BYTES, build_index, index_files
from eventsieve.llm.frames import arrow_uri
from eventsieve.llm.minimisers import (
    WindowStrategy,
    slices_outside_spans,
    remove_repeated_windows,
)
from eventsieve.sources.scratch import get_checkpoint_dir

_INVALID_UTF8_BYTE = b"\xff"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    max_pieces: int = 2000,
    memory_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once, within or across documents.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal spans, as ``start`` and exclusive ``end``) and
    ``kept``, the remaining bytes. ``kept`` is binary because a span may split a multibyte character.

    All occurrences are removed, so both copies of a duplicate row are emptied. Occurrences may overlap but never
    cross document boundaries. Nothing is removed from null, empty or short texts; long texts are searched in full.

    ``max_pieces`` limits the pieces per minimiser in a collection. An index larger than ``memory_bytes`` spills
    to the shared checkpoint directory, which must then be accessible to pyarrow. Neither affects the result.
    """
    if 2 * min_bytes > MAX_STRING_BYTES:
        raise ValueError(f"min_bytes may be at most {MAX_STRING_BYTES // 2}.")
    spill_dir = arrow_uri(docs.sparkSession, get_checkpoint_dir(docs.sparkSession))
    return remove_repeated_windows(
        docs, _ByteWindows(min_bytes, max_pieces, memory_bytes, spill_dir)
    )


class _ByteWindows(WindowStrategy):
    result_type = "n_bytes BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
    bucket_bytes = 1 << 18

    def __init__(self, length: int, max_pieces: int, memory_bytes: int, spill_dir: str):
        super().__init__(length, length - 2 * length // 5, max_pieces)
        self.memory_bytes = memory_bytes
        self.folder = spill_dir

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, None]:
        return *arrays.flatten(texts), None

    def pack(self, piece: bytes) -> bytes:
        return piece

    def count_units(self, pieces: pa.Array) -> np.ndarray:
        return arrays.byte_lengths(pieces)

    def find_repeats(self, pieces: pa.Array, minimisers: np.ndarray) -> np.ndarray:
        window_counts = arrays.byte_lengths(pieces) - self.length + 1
        strings = pieces.to_pylist()
        boundaries = [*np.flatnonzero(arrays.run_start_mask(minimisers)), len(pieces)]
        for start, stop in pairwise(boundaries):
            strings[start:stop] = self._abbreviate(
                strings[start:stop],
                b"%b%x%b" % (_INVALID_UTF8_BYTE, start, _INVALID_UTF8_BYTE),
            )
        data, offsets = arrays.flatten(pa.array(strings))

        longest_match = np.zeros(len(data) + 1, np.uint16)
        previous_suffix = len(data)
        with index_files(
            len(data) + len(pieces), self.memory_bytes, self.folder
        ) as files:
            for page in build_index(data, offsets, files):
                suffixes = np.append(previous_suffix, page["suffix"])
                np.maximum.at(longest_match, suffixes[1:], page["common"])
                np.maximum.at(longest_match, suffixes[:-1], page["common"])
                previous_suffix = suffixes[-1]
        piece_indices, window_offsets = arrays.expand_counts(window_counts)
        return (
            longest_match[offsets[piece_indices] + window_offsets]
            >= (np.diff(offsets) - window_counts + 1)[piece_indices]
        )

    def _abbreviate(self, pieces: list[bytes], placeholder: bytes) -> list[bytes]:
        """Replace the minimiser with ``placeholder`` if it occurs once in every window, preserving window equality.

        Shorter strings are cheaper to index, as build cost is quadratic in string length.
        """
        start = arrays.hash_ngrams(
            np.frombuffer(pieces[0], np.uint8), self.run_length
        ).argmin()
        minimiser = pieces[0][start : start + self.run_length]
        for piece in pieces:
            in_every_window = (
                len(piece) - self.length
                <= piece.find(minimiser)
                == piece.rfind(minimiser)
                <= self.length - len(minimiser)
            )
            if _INVALID_UTF8_BYTE in piece or not in_every_window:
                return pieces
        return [piece.replace(minimiser, placeholder) for piece in pieces]

    def remove(self, text: bytes, spans: list[tuple[int, int]]) -> tuple:
        remaining_bytes = b"".join(slices_outside_spans(text, spans))
        return len(text), len(text) - len(remaining_bytes), spans, remaining_bytes
