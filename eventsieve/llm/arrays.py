"""Array steps on batches of texts, for use inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, back to back, and the offsets between the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_words(texts: pa.Array, word_bytes: np.ndarray | None = None) -> Words:
    """The runs of bytes that the table ``word_bytes`` marks; by default of all but ASCII white space."""
    data, offsets = flatten(texts)
    inside = (
        (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        if word_bytes is None
        else word_bytes[data]
    )
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, taken eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))

    def hash_lanes(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
            + left.view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = words.ends - words.starts
    hashes = hash_lanes(words.starts, lengths)
    long = np.flatnonzero(lengths > 8)
    owner, lane = expand_counts((lengths[long] - 1) // 8)
    owner, skipped = long[owner], 8 * (lane + 1)
    np.add.at(
        hashes,
        owner,
        hash_lanes(words.starts[owner] + skipped, lengths[owner] - skipped),
    )
    return hashes


def hash_ngrams(units: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive units, from the hashes of runs of half the length."""
    hashes, covered = units.astype(np.uint64), 1
    if units.dtype == np.uint8 and length >= 8:
        hashes = mix64(np.ndarray(len(units) - 7, "<u8", units, strides=(1,)).copy())
        covered = 8
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(int(GOLDEN_GAMMA), covered, 1 << 64))
            + hashes[step:]
        )
        covered += step
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The borders of stretches of the given lengths, from 0 to their sum."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - lengths_to_offsets(counts)[owner]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal values."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes sum to at most ``limit`` plus that of their last item."""
    firsts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*firsts.tolist(), len(sizes)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The number of bytes in each of the texts, which must not be null."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about ``limit`` bytes of ``column``. No text is split."""
    for batch in batches:
        for portion in slice_by_size(byte_lengths(batch[column]), limit):
            yield batch[portion]
