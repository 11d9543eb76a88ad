"""Storage for token ids as length-delimited, checksummed records, with an offset index for shuffled reads.

A dataset directory contains pairs of record and index files, plus a Parquet table, ``manifest``, that lists
them in order. All numbers are little-endian.

``*.records``
    Per document: the payload length (8 bytes), the masked CRC-32 of the length (4), the payload, and its
    masked CRC-32 (4). The payload is the doc_id (8), its not-null flag (1), the bytes per id (1) and the token ids.
``*.index``
    Per record: its byte offset in the file (8) and the number of preceding tokens in the file (8).

Each task attempt writes to a unique file name, and only the attempt that Spark commits is listed in the
manifest. Orphaned files from a lost executor are therefore never read.
"""

import os
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventsieve.llm import arrays
from eventsieve.llm.frames import arrow_uri, text_or_empty

_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<q?B"
INDEX_ENTRY = np.dtype([("offset", "<i8"), ("ids_before", "<i8")])
# Standard CRC masking constant. Masking avoids accidental matches when the data itself contains checksums.
_MASK_DELTA = 0xA282EAD8

_PORTION_BYTES = 1 << 23
_WORDS_PER_BATCH = 10_000
_REMEMBERED_BYTES = 1 << 26


class CorruptRecordError(ValueError):
    """Raised when a file is inconsistent with its checksums, its index or the manifest."""


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    file_bytes: int = 160 << 20,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids to a new ``folder``, sorted by ``doc_id``.

    ``tokenizer_file`` is a JSON file for the tokenizers library; no special tokens are added. Set ``by_word`` to
    cache encodings per word in each task, provided the tokenizer drops whitespace and encodes words independently.
    Each file covers about ``file_bytes`` of text. ``folder`` must be accessible to pyarrow on every executor.

    Null and empty texts produce only the EOS token, and long texts are never split across records. Null ids sort
    first. Ties on id are broken by a hash of the text, and duplicate rows each get their own record.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = max(
        total_bytes // file_bytes + 1, spark.sparkContext.defaultParallelism
    )
    partitioned = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange(
        n_partitions, "doc_id", "tie"
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    write_partition = partial(
        _write_file,
        arrow_uri(spark, folder),
        partial(_CachingEncoder, tokenizer_json, eos_id, by_word),
    )
    manifest_schema = "part INT, name STRING, n_records BIGINT, n_tokens BIGINT"
    partitioned.sortWithinPartitions("doc_id", "tie").mapInArrow(
        write_partition, manifest_schema
    ).write.parquet(f"{folder}/manifest")


def read_token_records(
    spark: SparkSession, folder: str, seed: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every record.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``seed`` is given, records are shuffled within each
    file. Every record is validated, and corruption fails the job with a ``CorruptRecordError``.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = manifest.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    )
    read_partition = partial(_read_files, arrow_uri(spark, folder), seed)
    return files.repartition(manifest.count() or 1).mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


class _CachingEncoder:
    """A tokenizer wrapper with an optional per-word cache of token ids."""

    def __init__(self, tokenizer_json: str, eos_id: int, by_word: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(eos_id, *self._tokenizer.get_vocab().values())
        self.end = np.array([eos_id], "<u2" if max_token_id < 1 << 16 else "<u4")
        self._list_type = pa.large_list(pa.from_numpy_dtype(self.end.dtype))
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], self._list_type
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without the EOS token."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            dict_encoded = words.flatten().dictionary_encode()
            ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            text_offsets = ids.offsets.take(words.offsets)
        else:
            ids = self._encode_each(texts)
            text_offsets = ids.offsets
        return np.split(ids.flatten().to_numpy(), text_offsets.to_numpy()[1:-1])

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached early.
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(cache_misses)])
        return self._ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts[start : start + _WORDS_PER_BATCH].to_pylist()
            for start in range(0, len(texts), _WORDS_PER_BATCH)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        ids = [
            pa.array([encoding.ids for encoding in batch], self._list_type)
            for batch in encoded_batches
        ]
        return pa.chunked_array(ids, self._list_type).combine_chunks()


def _append_checksum(data: bytes) -> bytes:
    """Return ``data`` followed by its masked CRC-32 (rotated right by 15 bits, plus a constant)."""
    crc = zlib.crc32(data)
    return data + struct.pack(
        _CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _read_and_verify(file: pa.NativeFile, length: int) -> bytes:
    buffer = file.read(length + struct.calcsize(_CHECKSUM))
    if buffer != _append_checksum(buffer[:length]):
        raise CorruptRecordError(
            f"The {length} bytes at offset {file.tell() - len(buffer)} fail their checksum."
        )
    return buffer[:length]


def _write_file(
    folder: str, new_encoder: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = arrays.split_batches(batches, "text", _PORTION_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    encoder = new_encoder()
    partition_id = TaskContext.get().partitionId()
    name = f"tokens-{partition_id:06d}-{uuid4().hex}"
    n_records = 0
    n_tokens = 0
    offset = 0
    open_output = partial(fs.open_output_stream, buffer_size=1 << 20)
    with open_output(f"{path}/{name}.records") as records_file, open_output(
        f"{path}/{name}.index"
    ) as index_file:
        for batch in chain([first_chunk], chunks):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                header = struct.pack(
                    _HEADER, doc_id or 0, doc_id is not None, ids.itemsize
                )
                payload = header + ids.tobytes() + encoder.end.tobytes()
                index_file.write(np.array((offset, n_tokens), INDEX_ENTRY).tobytes())
                offset += records_file.write(
                    _append_checksum(struct.pack(_LENGTH, len(payload)))
                    + _append_checksum(payload)
                )
                n_records, n_tokens = n_records + 1, n_tokens + len(ids) + 1
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "name": [name],
            "n_records": [n_records],
            "n_tokens": [n_tokens],
        }
    )


def _read_files(
    folder: str, seed: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": pa.binary(),
        }
    )
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_stream(f"{path}/{manifest_row['name']}.index") as stream:
            index = np.frombuffer(stream.read(), INDEX_ENTRY)
        if len(index) != manifest_row["n_records"]:
            raise CorruptRecordError(
                f"{manifest_row['name']}.index has {len(index)} of {manifest_row['n_records']} entries."
            )
        lengths = np.diff(index["ids_before"], append=manifest_row["n_tokens"])
        order = np.arange(len(index))
        if seed is not None:
            np.random.default_rng([seed, manifest_row["part"]]).shuffle(order)
        with fs.open_input_file(f"{path}/{manifest_row['name']}.records") as file:
            for chunk in arrays.slice_by_size(4 * lengths[order], _PORTION_BYTES):
                entries = zip(
                    index[order[chunk]].tolist(),
                    lengths[order[chunk]].tolist(),
                    strict=True,
                )
                rows = [
                    _read_record(
                        file, offset, manifest_row["start"] + token_offset, length
                    )
                    for (offset, token_offset), length in entries
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)


def _read_record(file: pa.NativeFile, offset: int, start: int, n_tokens: int) -> dict:
    file.seek(offset)
    (length,) = struct.unpack(_LENGTH, _read_and_verify(file, struct.calcsize(_LENGTH)))
    payload = _read_and_verify(file, length)
    doc_id, has_id, bytes_per_id = struct.unpack_from(_HEADER, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_HEADER)
    ).astype("<u4")
    if len(ids) != n_tokens:
        raise CorruptRecordError(
            f"The record at offset {offset} has {len(ids)} ids; its index says {n_tokens}."
        )
    return {
        "doc_id": doc_id if has_id else None,
        "start": start,
        "n_tokens": n_tokens,
        "ids": ids.tobytes(),
    }
