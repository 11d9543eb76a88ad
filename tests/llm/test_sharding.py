"""Tests for assigning and writing size-balanced shards."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventsieve.llm import queries
from eventsieve.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    read_documents,
)


def compute_shard_loads(rows, n_shards):
    loads = [0] * n_shards
    for row in rows:
        loads[row.shard] += row.size
    return sorted(loads)


def test_query_matches_greedy_lpt_schedule_with_contiguous_slots(spark, corpus_dir):
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text, _ in read_documents(corpus_dir)
    ]
    assignments = queries.shard_assignment(spark, corpus_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert to_multiset(
        (*row[:4], row.grown_shard) for row in assignments
    ) == to_multiset(expected)

    loads = [0] * 40
    for load in sorted(
        (
            (len(text) + 16) * n
            for text, n in Counter(text for _, text in texts).items()
        ),
        reverse=True,
    ):
        loads[loads.index(min(loads))] += load
    assert compute_shard_loads(assignments, 40) == sorted(loads)

    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.size, row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in texts}
    )


def test_batched_assignment_is_balanced_and_deterministic_with_skewed_group(spark):
    rng = random.Random(3)
    rows = [
        (n, "copy" * 30 if n % 3 == 0 else f"{n}" + "x" * int(rng.expovariate(0.01)))
        for n in range(6000)
    ]
    assignments = assign_shards(
        create_documents_df(spark, rows), shards=8, lot_groups=300
    ).collect()
    *other_loads, max_load = compute_shard_loads(assignments, 8)
    assert max_load == 2000 * 136
    assert other_loads[-1] < 1.01 * other_loads[0]
    assert to_multiset(
        assign_shards(
            create_documents_df(spark, rows[::-1]).repartition(3),
            shards=8,
            lot_groups=300,
        )
    ) == to_multiset(assignments)


def test_batched_assignment_balances_medium_sized_groups(spark):
    sizes = [40_000, 30_000, 20_000] + [2000] * 60 + [20] * 12_000
    rows = [(doc_id, f"{doc_id}".ljust(size)) for doc_id, size in enumerate(sizes)]
    loads = compute_shard_loads(
        assign_shards(
            create_documents_df(spark, rows), shards=10, lot_groups=200
        ).collect(),
        10,
    )
    assert loads[-1] < 1.04 * loads[0]


def test_colocates_rows_by_custom_key_and_writes_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(
            create_documents_df(spark, make_edge_case_documents()),
            3,
            together=F.col("source"),
        ),
        str(tmp_path / "out"),
    )
    files = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("out/shard=*/*.parquet")
    ]
    assert len(files) == 3
    assert sum(len(file["slot"]) for file in files) == len(make_edge_case_documents())
    assert all(file["slot"] == list(range(len(file["slot"]))) for file in files)
    assert (
        max(
            Counter(source for file in files for source in set(file["source"])).values()
        )
        == 1
    )


def test_large_shard_is_split_into_multiple_files_in_slot_order(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(doc_id, "copy" * 21) for doc_id in range(3000)]
    )
    write_shards(assign_shards(docs_df, 3), str(tmp_path / "out"), file_bytes=50_000)
    files = [
        pq.read_table(path)["slot"].to_pylist()
        for path in sorted(tmp_path.glob("out/shard=*/*.parquet"))
    ]
    assert [slot for file in files for slot in file] == list(range(3000))
    assert max(map(len, files)) < 750
