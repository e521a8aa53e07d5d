"""Tests for sharding: balance, contiguous slots, determinism and minimal movement on resharding."""

from collections import defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridtriage.llm import queries
from gridtriage.llm.__main__ import main
from gridtriage.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    write_tables,
)
from tests.support import (
    row_multiset,
    get_final_plan,
    largest_task_share,
    get_sample_dir,
)

KEYS = np.random.default_rng(0).integers(1 << 64, size=50_000, dtype=np.uint64)


def reference_shard_id(key: int, shard_count: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < shard_count:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("count", [1, 2, 16, 1_000_003])
def test_vectorised_jump_hash_matches_scalar_reference(count):
    assert jump_hash(KEYS[:500], count).tolist() == [
        reference_shard_id(int(k), count) for k in KEYS[:500]
    ]


def test_jump_hash_is_balanced_and_adding_a_shard_moves_minimal_keys():
    before = jump_hash(KEYS, 16)
    after = jump_hash(KEYS, 17)
    assert np.bincount(before) == pytest.approx(len(KEYS) / 16, rel=0.08)
    assert set(after[after != before]) == {16}
    assert (after != before).mean() == pytest.approx(1 / 17, rel=0.08)


@pytest.mark.parametrize("row_count", [len(EDGE_CASE_DOCUMENTS), 0])
def test_job_manifest_matches_stored_edge_case_rows(spark, tmp_path, row_count):
    input_dir = write_tables(
        tmp_path, documents=make_edge_case_documents(spark).limit(row_count)
    )
    manifest = queries.sharded_documents(spark, input_dir).collect()
    encoded_docs = [
        (n, (text or "").encode()) for n, text, _ in EDGE_CASE_DOCUMENTS[:row_count]
    ]
    expected = [
        (doc_id, len(text) + 1, crc32(text), "key") for doc_id, text in encoded_docs
    ]
    assert row_multiset(row[:4] for row in manifest) == row_multiset(expected)
    assert all(
        0 <= row.shard < 16 and row.grown_shard in (row.shard, 16) for row in manifest
    )
    assert len({(row.doc_id, row.shard) for row in manifest}) == len(dict(encoded_docs))
    assert_contiguous_slots(manifest)


def test_slots_are_independent_of_partitioning_and_files_are_sorted_by_slot(
    spark, configure, tmp_path
):
    rows = [(n, f"text {n}") for n in range(2_000)]
    baseline = assign_shards(documents(spark, rows, 1), 3).collect()
    configure({"spark.sql.shuffle.partitions": "13"})
    written_df = write_shards(
        documents(spark, rows[::-1], 5), 3, str(tmp_path / "shards")
    )
    assert row_multiset(written_df.select(baseline[0].__fields__)) == row_multiset(
        baseline
    )

    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(len(slots)))
    moved = row_multiset(find_rows_to_reshard(written_df, 4).select("grown_shard"))
    assert moved == {(3,): pytest.approx(500, rel=0.15)}


def test_hot_key_is_distributed_across_tasks_and_text_is_shuffled_once(
    spark, as_if_large
):
    docs = spark.range(4_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "'one' AS source"
    )
    sharded = assign_shards(docs, 2, key="source")
    assert largest_task_share(sharded) < 0.2
    plan = get_final_plan(sharded).partition("BroadcastQueryStage")[0]
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("doc_id, text", [("NULL", "string(id)"), ("0", "'the same'")])
def test_skewed_id_is_distributed_across_tasks_in_deterministic_order(
    spark, configure, doc_id, text
):
    def shard_docs(num_partitions: int):
        configure({"spark.sql.shuffle.partitions": str(15 + num_partitions)})
        docs = spark.range(0, 3_000, numPartitions=num_partitions).selectExpr(
            f"if(id % 2 = 0, {doc_id}, id) AS doc_id",
            f"if(id % 2 = 0, {text}, '') AS text",
        )
        return assign_shards(docs, 2)

    rows = shard_docs(1).collect()
    assert_contiguous_slots(rows)
    assert (
        len(rows) == 3_000 and len({(row.doc_id, row.shard) for row in rows}) == 1_501
    )
    assert row_multiset(shard_docs(5)) == row_multiset(rows)
    assert largest_task_share(shard_docs(1).filter("slot >= 0")) < 0.15


def test_duplicates_can_be_assigned_non_adjacent_slots(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(500)] * 2)

    def count_adjacent_duplicates(**options) -> int:
        rows = sorted(
            assign_shards(docs, 1, **options).select("slot", "doc_id").collect()
        )
        return sum(a.doc_id == b.doc_id for a, b in pairwise(rows))

    assert count_adjacent_duplicates() == 500
    assert count_adjacent_duplicates(most_neighbours=1) < 10


def test_cli_writes_shards_and_manifest(spark, tmp_path):
    shards_dir = str(tmp_path / "shards")
    manifest_dir = str(tmp_path / "listing")
    main(
        [
            "sharded_documents",
            get_sample_dir("sf0.001"),
            "--folder",
            shards_dir,
            "--output",
            manifest_dir,
        ]
    )
    shards_df, manifest_df = (
        spark.read.parquet(f)["doc_id", "shard", "slot"]
        for f in (shards_dir, manifest_dir)
    )
    assert (
        row_multiset(shards_df) == row_multiset(manifest_df)
        and shards_df.count() == 200
    )
