"""Read a large JSON file of any layout in parallel.

Whether a brace starts a record depends on all preceding input, but only through a small parser state: the
nesting depth and whether a string is open. The file is therefore split into arbitrary chunks, and

1. each chunk computes, in parallel, its state transition for every possible start state;
2. these summaries, about one row per megabyte, are applied in order to resolve the actual states;
3. records that span chunk boundaries are reassembled from their fragments.

Only those fragments are shuffled. Each chunk speculates that its minimum nesting depth is the top level, and the
complete records that follow stay in their partition. A chunk is re-split only if step 2 disproves that assumption.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from eventsieve.functions.sql import exprs
from eventsieve.operators.validation import EVIDENCE_LENGTH
from eventsieve.schema import column_names
from eventsieve.sources.scratch import materialize

# Pickle by value so the UDFs below can run on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UP_TO_BRACE = re.compile(rb'(?s)(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+')
_REST_OF_STRING = re.compile(rb'(?s)(?:[^"\\]++|\\.)*+"')
_MAX_CHARACTER_BYTES = 4

_SPLIT = ["file_path", "file_size", "file_block_start"]
_CHUNK_KEY = ["file_path", "piece"]

# In a chunk, bytes before ``head`` belong to an earlier record, and bytes from ``tail`` on to an unfinished one.
# Each transition is (head, tail, final depth, 1 if the chunk ends inside a string).
_TRANSITIONS_TYPE = "ARRAY<ARRAY<BIGINT>>"
_CHUNKS_DDL = (
    "file_path STRING, file_size BIGINT, piece BIGINT, content BINARY, size BIGINT, head BIGINT, tail BIGINT,"
    f" unquoted {_TRANSITIONS_TYPE}, quoted {_TRANSITIONS_TYPE}"
)
_BOUNDARIES_DDL = "file_path STRING, piece BIGINT, head BIGINT, tail BIGINT, owner BIGINT, ending STRING, as_assumed BOOLEAN"
_BOUNDARY_TYPES = (pa.string(), *[pa.int64()] * 4, pa.string(), pa.bool_())
_PIECE_NAMES = column_names(_CHUNKS_DDL)
_BORDER_SCHEMA = pa.schema(
    zip(column_names(_BOUNDARIES_DDL), _BOUNDARY_TYPES, strict=True)
)


def split_at_braces(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read segments delimited by opening braces, so Spark's text reader can split any layout, even one long line."""
    segments = spark.read.text(path, lineSep="{", recursiveFileLookup=True)
    return segments.selectExpr(
        *(f"_metadata.{field}" for field in _SPLIT), "binary(value) AS value"
    )


def merge_at_record_boundaries(segments: DataFrame) -> DataFrame:
    """Merge ``split_at_braces`` segments into record-aligned blocks with ``file_path``, ``block`` and ``content``.

    Terminated records are kept intact. An unterminated record is always skipped, so its block holds only the prefix
    shown in the audit. ``file_size`` may be null if the segments omit nothing but the braces between them.
    """
    chunks = materialize(
        segments.select(*_SPLIT, "value").mapInArrow(_summarize_chunks, _CHUNKS_DDL)
    )
    summaries = (
        chunks.drop("content")
        .repartition("file_path")
        .sortWithinPartitions(*_CHUNK_KEY)
    )
    boundaries = materialize(
        summaries.mapInArrow(_resolve_chunk_boundaries, _BOUNDARIES_DDL)
    )
    corrections = materialize(
        boundaries.filter("NOT as_assumed").select(
            *_CHUNK_KEY, "head", "tail", "ending"
        )
    )
    chunks = chunks.join(
        corrections.toDF(*_CHUNK_KEY, "true_head", "true_tail", "ending"),
        _CHUNK_KEY,
        "left",
    ).selectExpr(
        *_CHUNK_KEY,
        "concat(content, binary(coalesce(ending, ''))) AS content",
        "int(coalesce(true_head, head)) AS head",
        "int(coalesce(true_tail, tail)) AS tail",
    )

    chunk_ends = chunks.selectExpr(
        *_CHUNK_KEY,
        "substring(content, 1, head) AS front",
        "substring(content, tail + 1) AS back",
    )
    fragments_expr = "inline(array(struct(owner, front AS part), struct(piece AS owner, back AS part)))"
    fragments = chunk_ends.join(
        boundaries.select(*_CHUNK_KEY, "owner"), _CHUNK_KEY
    ).selectExpr(*_CHUNK_KEY, fragments_expr)
    sorted_fragments = (
        "sort_array(collect_list(struct(piece, string(part) AS part))).part"
    )
    spanning_records = fragments.filter("owner IS NOT NULL").groupBy(
        "file_path", *exprs("2 * owner + 1 AS block")
    )
    inner_blocks = chunks.selectExpr(
        "file_path",
        "2 * piece AS block",
        "substring(content, head + 1, tail - head) AS content",
    )
    return inner_blocks.unionByName(
        spanning_records.agg(
            *exprs(f"binary(array_join({sorted_fragments}, '')) AS content")
        )
    )


def _summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rejoin segments with their brace delimiters, yielding one chunk and its transitions per batch and file split."""
    chunk_counts: dict[tuple, int] = {}
    for batch in batches:
        splits = (
            pa.table(batch)
            .group_by(_SPLIT, use_threads=False)
            .aggregate([("value", "list")])
        )
        contents = pc.binary_join(splits["value_list"], b"{").to_pylist()
        for split, content in zip(
            splits.drop(["value_list"]).to_pylist(), contents, strict=True
        ):
            path, file_size, split_start = split_key = tuple(split.values())
            # Each segment takes at least one byte, so chunk IDs never reach the next split's start offset.
            chunk_id = split_start + chunk_counts.get(split_key, 0)
            chunk_counts[split_key] = chunk_id - split_start + 1
            content = b"{" + content if chunk_id else content
            unquoted, quoted = _compute_state_transitions(content)
            # Assume the greatest start depth from which the chunk returns to the top level.
            head, tail, _, _ = unquoted[-2]
            values = (
                path,
                pa.scalar(file_size, pa.int64()),
                chunk_id,
                content,
                len(content),
                head,
                tail,
                unquoted,
                quoted,
            )
            yield pa.record_batch([[value] for value in values], _PIECE_NAMES)


def _compute_state_transitions(chunk: bytes) -> list[list[tuple[int, ...]]]:
    """Return two lists of transitions indexed by start depth, for starting outside and inside a string.

    Each list ends at the first start depth whose record never closes; greater ones only increase the final depth.
    """
    end_states: dict[int, tuple[int, int, int]] = {-1: (len(chunk), 0, 0)}

    def scan_from_top_level(head: int) -> tuple[int, ...]:
        # Scans quickly converge on the same record start, so memoize end states by start offset.
        record_starts, start = [], chunk.find(b"{", head)
        while start not in end_states:
            record_starts.append(start)
            end, depth, in_string = _scan_to_record_end(chunk, start + 1, 0)
            if depth:
                end_states[start] = (start, depth, in_string)
            else:
                start = chunk.find(b"{", end)
        end_states.update(dict.fromkeys(record_starts, end_states[start]))
        return head, *end_states[start]

    transition_tables = []
    for starts_in_string in (0, 1):
        transitions = [scan_from_top_level(0)]
        head, depth, in_string = _scan_to_record_end(chunk, 0, starts_in_string)
        while not depth:
            transitions.append(scan_from_top_level(head))
            head, depth, in_string = _scan_to_record_end(chunk, head, 0)
        transition_tables.append([*transitions, (head, head, depth, in_string)])
    return transition_tables


def _scan_to_record_end(
    chunk: bytes, offset: int, in_string: int
) -> tuple[int, int, int]:
    """Scan from depth 1 until the record closes or the chunk ends, and return the final offset and parser state."""
    if in_string:
        if not (string_match := _REST_OF_STRING.match(chunk, offset)):
            return len(chunk), 1, 1
        offset = string_match.end()
    depth = 1
    while depth:
        offset = _UP_TO_BRACE.match(chunk, offset).end() + 1
        token = chunk[offset - 1 : offset]
        if token not in (b"{", b"}"):
            return len(chunk), depth, int(token == b'"')
        depth += 1 if token == b"{" else -1
    return offset, 0, 0


def _resolve_chunk_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    boundaries = (
        boundary
        for _, group in groupby(chunks, itemgetter("file_path"))
        for boundary in _resolve_file_boundaries(group)
    )
    for boundary_batch in batched(boundaries, 10_000):
        yield pa.RecordBatch.from_pylist(boundary_batch, _BORDER_SCHEMA)


def _resolve_file_boundaries(chunks: Iterable[dict]) -> Iterator[dict]:
    """Propagate parser state across a file's chunks. ``owner`` is the chunk where the head fragment's record starts."""
    depth = 0
    in_string = 0
    bytes_read = 0
    pending = []
    for chunk in chunks:
        transitions = chunk["quoted" if in_string else "unquoted"]
        excess_depth = depth - (len(transitions) - 1)
        owner = pending[0]["piece"] if depth else None
        head, tail, depth, in_string = transitions[-1 if excess_depth >= 0 else depth]
        if excess_depth < 0:
            yield from pending
            pending = []
        boundary = {
            "file_path": chunk["file_path"],
            "piece": chunk["piece"],
            "head": head,
            "tail": tail,
            "owner": owner,
        }
        pending.append(
            boundary | {"as_assumed": (head, tail) == (chunk["head"], chunk["tail"])}
        )
        depth = depth + max(excess_depth, 0)
        bytes_read = bytes_read + chunk["size"]

    # The text reader drops a 3-byte BOM and a trailing opening brace. The size difference shows which were dropped.
    if chunk["file_size"] is not None and (chunk["file_size"] - bytes_read) % 3 == 1:
        shift = int(excess_depth >= 0)
        pending[-1] |= {
            "ending": "{",
            "as_assumed": False,
            "head": head + shift,
            "tail": tail + shift,
        }
    yield pending[0]
    prefix_bytes = 0
    for boundary in pending[1:]:
        yield (
            boundary
            if prefix_bytes < EVIDENCE_LENGTH * _MAX_CHARACTER_BYTES
            else boundary | {"owner": None}
        )
        prefix_bytes += boundary["head"]
