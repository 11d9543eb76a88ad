"""Small test corpora and pure-Python reference implementations for the operators. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names of the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key body runs fields row group size shard slot stretch before_stretch kept removed n_words words lines party cut "
    "start target taken fingerprint component_id matches contaminated learned block score tie KEY_ a.b"
).split()

_SYLLABLES = "ka lo mi ne ru sa ti vo we zu é ñu ßa 語 😀".split()


def generate_text(seed, n_words):
    """Generate lines of synthetic words, ending each line with a full stop."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES[:-1] * 5 + _SYLLABLES[-1:], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 25]) + "." for start in range(0, n_words, 25)
    )


def make_edge_case_documents():
    """Return ``(doc_id, text, source)`` rows that cover edge cases.

    Includes exact and near duplicates, shared passages, nulls, duplicate IDs and a long document.
    """
    passage = generate_text("passage", 90)
    rows = [(i, generate_text(i, 20 + 9 * i), f"s{i % 4}") for i in range(30)]
    rows += [
        (100 + i, f"{generate_text(-i, 60)} {passage} {generate_text(i / 7, 45)}", "s0")
        for i in range(1, 9)
    ]
    rows += [
        (200, rows[20][1], "s1"),
        (201, rows[20][1], None),
        rows[21],
        (5, generate_text("same id", 70), "é"),
    ]
    rows += [(210, rows[29][1].replace(rows[29][1].split()[140], "changed", 1), "s2")]
    rows += [
        (211, rows[25][1].replace(" ", " \t"), "s2"),
        (212, rows[26][1].replace("k", "K"), "s3"),
    ]
    rows += [
        (None, generate_text("no id", 80), "s1"),
        (None, generate_text("no id either", 55), None),
        (None, None, None),
    ]
    rows += [
        (300, None, "s0"),
        (301, "", "wordless"),
        (302, " \n\t\x0b\x0c\r", "s1"),
        (303, "one", "s2"),
    ]
    rows += [
        (304, "two words É\x00", ""),
        (305, "a" * 401, "s3"),
        (306, "tick tock " * 300, "s3"),
    ]
    rows += [
        (307, "<|endoftext|> it's $5 # é ́x ΟΔΟΣ", "s0"),
        (-(2**63), "again\nagain\n \n \nagain", "s0"),
    ]
    return rows + [(2**63 - 1, generate_text("long", 40_000) + " " + passage, "s0")]


def table(rows):
    """Convert ``(doc_id, text[, source])`` tuples to an Arrow table with the documents schema."""
    records = [
        dict(zip(("doc_id", "text", "source"), row, strict=False)) for row in rows
    ]
    return pa.Table.from_pylist(
        [{**r, "n_chars": r["text"] and len(r["text"]) or None} for r in records],
        SCHEMA,
    )


def create_documents_df(spark, rows):
    return spark.createDataFrame(table(rows))


def read_documents(data_dir):
    """Read the documents table in ``data_dir`` as ``(doc_id, text, source)`` tuples."""
    documents = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in documents.to_pylist()]


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def compute_repeat_masks(sequences, window_size):
    """Return a mask per sequence that flags elements in any window occurring more than once across all sequences."""
    counts = Counter(
        s[i : i + window_size]
        for s in sequences
        for i in range(len(s) - window_size + 1)
    )
    masks = [bytearray(len(s)) for s in sequences]
    for s, mask in zip(sequences, masks, strict=True):
        for i in range(len(s) - window_size + 1):
            if counts[s[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"\1" * window_size
    return masks
