"""Build the suffix array, BWT and LCP array of a string collection, one column of symbols at a time.

Implements Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of
string collections" (2013), with the longest common prefix (LCP) extension of Cox, Garofalo, Rosone and
Sciortino (2016). Each iteration extends the newest suffix of every string by one symbol. It scans the
current index to find the insertion points, then copies the index with the new suffixes inserted.
All access is sequential, so the index can be kept in a file with only one page in memory.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

# One entry per sorted suffix: its start offset, its LCP with the previous entry, the symbol that precedes
# it (the Burrows-Wheeler transform), and whether it is the most recently inserted suffix of its string.
ENTRY = np.dtype(
    [("suffix", "<u4"), ("common", "<u2"), ("symbol", "u1"), ("newest", "?")]
)
MAX_STRING_BYTES = np.iinfo(np.uint16).max
PAGE_ENTRIES = 1 << 18

_SYMBOLS = np.arange(256, dtype=np.uint8)


class MemoryFile:
    """In-memory page storage for a small index."""

    def __init__(self):
        self._pages: list[np.ndarray] = []

    def write(self, pages: Iterable[np.ndarray]) -> None:
        self._pages = list(pages)

    def read(self) -> Iterator[np.ndarray]:
        for page in self._pages:
            yield from np.array_split(page, 2) if len(page) > PAGE_ENTRIES else [page]


class ExternalFile:
    """File-backed page storage for an index, written and read sequentially."""

    def __init__(self, filesystem: FileSystem, path: str):
        self._system, self._path = filesystem, path

    def write(self, pages: Iterable[np.ndarray]) -> None:
        with self._system.open_output_stream(self._path) as stream:
            for page in pages:
                stream.write(page.view(np.uint8))

    def read(self) -> Iterator[np.ndarray]:
        with self._system.open_input_stream(self._path) as stream:
            while page := stream.read(PAGE_ENTRIES * ENTRY.itemsize):
                yield np.frombuffer(page, ENTRY)


IndexFile = MemoryFile | ExternalFile


@contextmanager
def index_files(
    entries: int, memory_bytes: int, folder: str
) -> Iterator[tuple[IndexFile, IndexFile]]:
    """Yield two files to double-buffer an index, spilling to a temp directory in ``folder`` above ``memory_bytes``."""
    if entries * ENTRY.itemsize <= memory_bytes:
        yield MemoryFile(), MemoryFile()
        return
    filesystem, parent_dir = FileSystem.from_uri(folder)
    spill_dir = f"{parent_dir}/suffixes-{uuid4().hex}"
    filesystem.create_dir(spill_dir)
    try:
        yield ExternalFile(filesystem, f"{spill_dir}/even"), ExternalFile(
            filesystem, f"{spill_dir}/odd"
        )
    finally:
        filesystem.delete_dir(spill_dir)


def build_index(
    data: np.ndarray, offsets: np.ndarray, files: tuple[IndexFile, IndexFile]
) -> Iterator[np.ndarray]:
    """Return sorted pages of ``ENTRY`` for all suffixes of the strings ``data[offsets[i]:offsets[i + 1]]``.

    Empty suffixes sort first, and an LCP never extends past the end of a string. Strings are left-aligned,
    so shorter ones start in a later iteration and all finish together. The BWT symbol of a full string is 0.
    """
    lengths = np.diff(offsets)
    if lengths.max() > MAX_STRING_BYTES:
        raise ValueError(f"A string may have at most {MAX_STRING_BYTES} bytes.")
    index, next_index = files
    index.write([])
    num_strings = 0
    symbol_counts = np.zeros(256, np.int64)
    for column in range(lengths.max(), -1, -1):
        end_offsets = offsets[1:][lengths == column]
        bucket_starts = (
            num_strings + len(end_offsets) + np.cumsum(symbol_counts) - symbol_counts
        )
        empty_suffixes = (
            np.arange(num_strings, num_strings + len(end_offsets)),
            end_offsets,
            end_offsets[:0],
            end_offsets[:0],
        )
        extended_suffixes = _locate_insertions(index.read(), bucket_starts)
        rows, suffixes, lcp_rows, lcp_values = map(
            np.concatenate, zip(empty_suffixes, *extended_suffixes, strict=True)
        )
        num_strings += len(end_offsets)

        order = np.argsort(rows)
        new_entries = np.zeros(len(rows), ENTRY)
        new_entries["suffix"], new_entries["newest"] = suffixes[order], True
        if column:
            new_entries["symbol"] = data[suffixes[order] - 1]
        symbol_counts += np.bincount(new_entries["symbol"], minlength=256)
        next_index.write(
            _insert_entries(
                index.read(), rows[order], new_entries, lcp_rows, lcp_values
            )
        )
        index, next_index = next_index, index
    return index.read()


def _locate_insertions(
    pages: Iterator[np.ndarray], next_rows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each page, yield the rows and start offsets of the extended suffixes, then the LCP update rows and values.

    Suffixes preceded by the same symbol keep their relative order when it is prepended (LF mapping). The LCP of
    two that become adjacent is one plus the minimum LCP between their current rows.
    """
    entries, last_occurrences = None, None
    for page in pages:
        num_carried = 0
        if entries is not None:
            # Only the last entry for each symbol needs to be carried over from earlier pages.
            carryover = entries[last_occurrences]
            num_carried = len(last_occurrences)
            carryover["common"] = np.minimum.reduceat(
                entries["common"].copy(), np.append(0, last_occurrences[:-1] + 1)
            )
            next_rows[carryover["symbol"]] -= 1
            page = np.concatenate(
                [carryover.view(np.uint64), page.view(np.uint64)]
            ).view(ENTRY)
        entries, symbols = page, page["symbol"].copy()
        order = np.argsort(symbols, kind="stable")
        bucket_bounds = np.append(
            np.searchsorted(symbols, _SYMBOLS, sorter=order), len(order)
        )
        row_offsets = next_rows - bucket_bounds[:-1]

        newest_idx = np.flatnonzero(entries["newest"].take(order, mode="clip"))
        extend_idx = newest_idx[order[newest_idx] >= num_carried]
        lcp_idx = np.concatenate(
            [newest_idx[newest_idx > 0], newest_idx[newest_idx < len(order) - 1] + 1]
        )
        lcp_idx = lcp_idx[symbols[order[lcp_idx]] == symbols[order[lcp_idx - 1]]]
        lcp_values = (
            _range_minima(entries["common"], order[lcp_idx - 1] + 1, order[lcp_idx]) + 1
        )
        suffixes = entries["suffix"][order[extend_idx]] - 1
        yield extend_idx + row_offsets[
            symbols[order[extend_idx]]
        ], suffixes, lcp_idx + row_offsets[symbols[order[lcp_idx]]], lcp_values

        next_rows = row_offsets + bucket_bounds[1:]
        last_occurrences = np.sort(
            order[bucket_bounds[1:][bucket_bounds[1:] > bucket_bounds[:-1]] - 1]
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range from ``starts[i]`` to ``ends[i]``."""
    # Sort by descending start so that reduceat does no work on the gaps between ranges.
    order = np.argsort(-starts)
    minima = np.empty(len(order), values.dtype)
    minima[order] = np.minimum.reduceat(
        values, np.column_stack([starts[order], ends[order]]).ravel()
    )[::2]
    return np.minimum(minima, values[ends])


def _insert_entries(
    pages: Iterator[np.ndarray],
    rows: np.ndarray,
    new_entries: np.ndarray,
    lcp_rows: np.ndarray,
    lcp_values: np.ndarray,
) -> Iterator[np.ndarray]:
    """Copy the pages, inserting ``new_entries`` at ``rows`` (ascending) and setting ``lcp_values`` at ``lcp_rows``."""
    insertion_points = rows - np.arange(len(rows))
    num_copied = num_inserted = 0
    for page in pages:
        start = num_copied + num_inserted
        num_copied = num_copied + len(page)
        insert_slice = slice(
            num_inserted,
            num_inserted := int(np.searchsorted(insertion_points, num_copied, "right")),
        )
        is_existing = np.ones(num_copied + num_inserted - start, bool)
        is_existing[rows[insert_slice] - start] = False
        merged = np.empty(len(is_existing), ENTRY)
        merged.view(np.uint64)[is_existing] = page.view(np.uint64)
        merged["newest"] = False
        merged.view(np.uint64)[rows[insert_slice] - start] = new_entries.view(
            np.uint64
        )[insert_slice]
        on_page = (lcp_rows >= start) & (lcp_rows < start + len(merged))
        merged["common"][lcp_rows[on_page] - start] = lcp_values[on_page]
        yield merged
    if not num_copied:
        yield new_entries
