"""Queries that run the corpus operators with production settings on the tables in a data directory.

Each query takes ``(spark, data_dir)`` and returns a result for every row, with large outputs replaced by digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm import mixing, quality
from eventsieve.llm.decontamination import find_contamination
from eventsieve.llm.frames import WORD, read_table, repartition_if_small, text_bytes
from eventsieve.llm.html_extraction import extract_main_text
from eventsieve.llm.language_model import score_documents
from eventsieve.llm.sharding import assign_shards
from eventsieve.llm.simhash import near_duplicate_groups
from eventsieve.llm.substring_dedup import remove_repeated_passages
from eventsieve.llm.suffix_dedup import remove_repeated_bytes
from eventsieve.llm.token_records import read_token_records, write_token_records
from eventsieve.sources.scratch import new_workspace

SHARDS = 40
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 5, 2 and 1 and at most two epochs."""
    return mixing.plan_mix(
        docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal statistics."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return remove_repeated_bytes(docs, min_bytes=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages and return per-document removal statistics."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return remove_repeated_passages(docs, window_words=35).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


REPEATED_PASSAGES_SQL = f"""WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '{WORD}') AS words
    FROM documents
), places AS (
    SELECT row_no, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts
), phrases AS (
    SELECT row_no, place, string_agg(word, ' ') OVER ahead AS phrase FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), repeats AS (
    SELECT row_no, place FROM phrases QUALIFY count(*) OVER (PARTITION BY phrase) > 1
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM places ANTI JOIN (SELECT row_no, unnest(range(place, place + 35)) AS place FROM repeats) USING (row_no, place)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)"""


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, colocating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard requires a full reassignment.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_bytes())
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and results under the base and standard policies."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    ledger = quality.write_ledger(docs, new_workspace(spark, "ledger"))
    results = quality.apply_policy(ledger, quality.STANDARD).withColumn(
        "base_failed", ~quality.BASE.keeps()
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_bits", "policy"
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token records, then read them back and return a summary of each.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = new_workspace(spark, "tokens")
    write_token_records(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_file,
        END_ID,
        by_word=True,
    )
    return read_token_records(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    mix = standard_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity score."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    results = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    similarity_sql = "coalesce(array_max(matches.similarity), 0D) AS similarity"
    return results.selectExpr(
        "doc_id", "contaminated", "size(matches) AS n_items", similarity_sql, "matches"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on about 80% of the documents.

    A document is held out if the CRC-32 of its id modulo 5 is 1. Documents with a null id are used for training.
    """
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    return score_documents(docs, ~is_held_out, order=3).selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )
