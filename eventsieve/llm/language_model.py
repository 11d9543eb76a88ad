"""Score documents with an unpruned n-gram language model trained on the corpus itself.

The full model would not fit on an executor, so it is never assembled. The corpus is split into blocks of a few
megabytes. Training counts are aggregated across blocks, and each block receives the global counts of its own distinct
n-grams. It then builds only the automaton states and arcs reachable from its text, and traverses them to score it.

Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm import arrays
from eventsieve.llm.backoff import BackoffAutomaton, NGrams, Smoothing
from eventsieve.llm.frames import stored, text_bytes
from eventsieve.llm.pooled_counts import (
    REQUEST_SCHEMA,
    resolve_requests,
    build_requests,
    initial_shard_bits,
    pack,
    extract_totals,
    unpack,
)

# Hash of the end-of-text token, which is also the context for a text's first word.
_END_TOKEN = np.uint64(0)
_SHARD_TOKENS = 1 << 21
DEFAULT_SMOOTHING = Smoothing()

_BLOCKS_SCHEMA = (
    "block BIGINT, doc_ids ARRAY<BIGINT>, learned ARRAY<BOOLEAN>, lengths ARRAY<BIGINT>, "
    "n_tokens BIGINT, n_learned BIGINT, words BINARY, tokens BINARY"
)
_SCORES_SCHEMA = "doc_id BIGINT, learned BOOLEAN, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"


def score_documents(
    docs_df: DataFrame,
    train_filter: Column,
    order: int = 3,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
    block_bytes: int = 3 << 20,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the rows matching ``train_filter``, and score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Returns ``doc_id``,
    ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability of the text),
    ``base_score`` (the same under the unigram model) and ``train_tokens``.

    Null and empty texts contain only the end token, and a long text is scored in full in a block sized to fit it.
    A null ``train_filter`` is treated as false. Duplicate rows are each counted and scored. Without training rows every
    token is out of vocabulary and all scores are 0. ``block_bytes`` bounds task memory and does not affect the result.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    is_train = F.coalesce(train_filter, F.lit(False))
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        is_train.alias("learned"),
        text_bytes().alias("body"),
    )
    blocks_df = stored(
        texts_df.mapInArrow(partial(_split_into_blocks, block_bytes), _BLOCKS_SCHEMA)
    )
    total_tokens, train_tokens = (
        total or 0 for total in blocks_df.groupBy().sum("n_tokens", "n_learned").first()
    )
    n_shards = (
        total_tokens // _SHARD_TOKENS
        + 4 * docs_df.sparkSession.sparkContext.defaultParallelism
    )
    bits = initial_shard_bits(n_shards.bit_length())

    response_dfs = []
    for length in range(1, order + 1):
        requests_df = blocks_df.mapInArrow(
            partial(_request_counts, length, bits), REQUEST_SCHEMA
        )
        response_dfs.append(
            resolve_requests(requests_df, bits, n_shards.bit_length()).withColumn(
                "length", F.lit(length)
            )
        )
    totals = train_tokens, response_dfs[0].groupBy().sum("n_distinct").first()[0] or 0

    cogrouped = blocks_df.groupBy("block").cogroup(
        reduce(DataFrame.union, response_dfs).groupBy("sender")
    )
    scores_df = cogrouped.applyInArrow(
        lambda block, counts: _score_block(block, counts, order, totals, smoothing),
        _SCORES_SCHEMA,
    )
    return scores_df.withColumn("train_tokens", F.lit(train_tokens).cast("long"))


class _Block:
    """One row of the block table: concatenated texts, encoded as token ids into a block-local vocabulary."""

    def __init__(self, batch: pa.Table | pa.RecordBatch, row_idx: int):
        self.doc_ids = batch["doc_ids"][row_idx].values
        self.learned = batch["learned"][row_idx].values
        self.lengths = batch["lengths"][row_idx].values.to_numpy()
        self.words = unpack(batch["words"][row_idx].as_py()).astype(np.uint64)
        self.tokens = unpack(batch["tokens"][row_idx].as_py()).astype(np.intp)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes, plus the end position and n-gram id of each occurrence."""
        if length == 1:
            unique_hashes, ngram_ids = np.unique(self.words, return_inverse=True)
            return unique_hashes, np.arange(len(self.tokens)), ngram_ids[self.tokens]
        hashes = word_hashes = self.words[self.tokens]
        for _ in range(length - 1):
            hashes = arrays.mix64(
                np.roll(hashes, 1) * arrays.GOLDEN_GAMMA + word_hashes
            )
        # An n-gram may start at the previous text's end token, but no earlier.
        positions = np.flatnonzero(arrays.expand_counts(self.lengths)[1] >= length - 2)
        unique_hashes, ngram_ids = np.unique(hashes[positions], return_inverse=True)
        return unique_hashes, positions, ngram_ids


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_idx, batch in enumerate(
        arrays.split_batches(batches, "body", block_bytes)
    ):
        words = arrays.find_words(batch["body"])
        lowercased = words._replace(
            data=np.frombuffer(words.data.tobytes().lower(), np.uint8)
        )
        tokens, hashes = pd.factorize(
            np.insert(arrays.hash_words(lowercased), words.offsets[1:], _END_TOKEN)
        )
        lengths = np.diff(words.offsets) + 1
        block = {
            "block": [TaskContext.get().partitionId() << 32 | block_idx],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "learned": pa.ListArray.from_arrays([0, len(batch)], batch["learned"]),
            "lengths": [lengths],
            "n_tokens": [lengths.sum()],
            "n_learned": [lengths[np.asarray(batch["learned"])].sum()],
            "words": [pack(hashes)],
            "tokens": [pack(tokens)],
        }
        yield pa.record_batch(block)


def _request_counts(
    length: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, block_id in enumerate(batch["block"].to_pylist()):
            block = _Block(batch, row_idx)
            hashes, positions, ngram_ids = block.ngrams(length)
            is_train = np.repeat(np.asarray(block.learned), block.lengths)[positions]
            counts = np.bincount(ngram_ids[is_train], minlength=len(hashes))
            yield from build_requests(block_id, hashes, counts, bits).to_batches()


def _score_block(
    blocks: pa.Table,
    responses: pa.Table,
    order: int,
    totals: tuple[int, int],
    smoothing: Smoothing,
) -> pa.Table:
    block = _Block(blocks, 0)

    def get_counts(length: int) -> np.ndarray:
        return extract_totals(
            responses.filter(responses["length"].to_numpy() == length)
        )

    token_counts = get_counts(1)
    tokens = block.ngrams(1)[2]
    higher_order_ngrams, lower_order_ids = [], tokens
    for length in range(2, order + 1):
        hashes, positions, ngram_ids = block.ngrams(length)
        sample_pos = np.empty(len(hashes), np.intp)
        sample_pos[ngram_ids] = positions
        higher_order_ngrams.append(
            NGrams(
                get_counts(length),
                tokens[sample_pos],
                lower_order_ids[sample_pos - 1],
                lower_order_ids[sample_pos],
            )
        )
        lower_order_ids = np.zeros_like(tokens)
        lower_order_ids[positions] = ngram_ids

    # The end-of-text token has the lowest hash, so its id is 0.
    automaton = BackoffAutomaton(
        token_counts, higher_order_ngrams, 0, totals, smoothing
    )
    sum_per_text = partial(
        np.add.reduceat, indices=arrays.lengths_to_offsets(block.lengths)[:-1]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "learned": block.learned,
            "n_tokens": block.lengths,
            "n_known": sum_per_text((token_counts > 0)[tokens], dtype=np.int64),
            "base_score": sum_per_text(
                np.log10(smoothing.unigram(token_counts, *totals))[tokens]
            ),
            "score": sum_per_text(automaton.walk(tokens)),
        }
    )
