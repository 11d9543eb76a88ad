"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventsieve.llm.bk_trees import build_similarity_edges
from eventsieve.llm.frames import document_key, stored, text_bytes, unique_column_name
from eventsieve.operators.components import connected_components

HASH_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of ``text``, a bitwise majority vote over the XXH64 hashes of its shingles.

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces; repeated shingles count each time.
    Shorter texts form a single shingle. Null texts and texts with no words hash to 0. Tied bits resolve to 0.
    """

    @F.arrow_udf("BIGINT")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py().lower().split(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text_bytes())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row. Long texts are not truncated.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the minimum
    id in the row's connected component, including its own, and is null only if all those ids are null.
    Texts with no words form one group.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = stored(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each of the ``near_duplicate_groups``.

    Ties on id are broken by a digest of the text. Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "key")
    first_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"].alias(
        key_col
    )
    keys_to_keep = stored(
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(first_key)
        .select(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(keys_to_keep, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``component``, the minimum fingerprint in its connected component."""
    fingerprints = stored(
        docs.select(
            "doc_id",
            document_key().alias("key"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(
        stored(build_similarity_edges(fingerprints, max_distance))
    )
    members = fingerprints.join(
        stored(components.toDF("fingerprint", "component")), "fingerprint", "left"
    )
    return members.withColumn("component", F.coalesce("component", "fingerprint"))


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )
