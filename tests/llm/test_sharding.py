"""Tests that shard assignment is balanced, stable and complete."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from moodwire.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    sharded_documents,
    write_shards,
)
from tests.llm.support import make_corpus_df, get_executed_plan, make_documents
from tests.support.compare import assert_same_rows, collect_rows


def signed_hash(data: bytes) -> int:
    return int.from_bytes(xxh64_intdigest(data, 42).to_bytes(8), signed=True)


@pytest.mark.parametrize("shards, size", [(1, 2), (7, 7), (10, 101), (64, TABLE_SIZE)])
def test_slot_counts_per_shard_differ_by_at_most_one(shards, size):
    slot_counts = Counter(build_lookup_table(range(shards), size))
    assert len(slot_counts) == shards and slot_counts.total() == size
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert (
        sum(old != new and old != 17 for old, new in zip(before, after))
        < 0.01 * TABLE_SIZE
    )
    assert build_lookup_table(reversed(range(64))) == before


@pytest.mark.parametrize("shards, size", [(0, 7), (8, 7), (3, 100), (3, 2**31 - 1)])
def test_rejects_invalid_lookup_table_parameters(shards, size):
    with pytest.raises(ValueError, match="prime"):
        build_lookup_table(range(shards), size)


def test_every_row_is_written_to_its_assigned_shard(sample, home):
    lookup_table = build_lookup_table([3, 5, 8], 101)
    expected = []
    for row in sample.rows:
        key = (
            signed_hash((row["text"] or "").encode())
            if row["doc_id"] is None
            else row["doc_id"]
        )
        slot = signed_hash(key.to_bytes(8, "little", signed=True)) % 101
        expected.append(row | {"slot": slot, "shard": lookup_table[slot]})
    written_df = write_shards(assign_shards(sample.documents, [3, 5, 8], 101), home)
    assert set(written_df.columns) == {*sample.documents.columns, "slot", "shard"}
    assert_same_rows(
        written_df.select(*written_df.columns[:5], "slot", "shard"), expected
    )


def test_output_is_partitioned_by_shard(spark, given, home):
    rows = collect_rows(sharded_documents(spark, given.path, home, shards=4))
    for shard in range(4):
        stored_ids = pq.read_table(Path(home, "shards", f"shard={shard}"))[
            "doc_id"
        ].to_pylist()
        assert sorted(stored_ids) == sorted(
            row["doc_id"] for row in rows if row["shard"] == shard
        )


def test_duplicate_texts_are_evenly_distributed_without_shuffle_by_slot(
    spark, as_if_huge
):
    assigned_df = assign_shards(
        make_corpus_df(spark, make_documents(["same"] * 4000)), range(4)
    )
    assert "hashpartitioning" not in get_executed_plan(assigned_df)
    assert all(
        900 < row["count"] < 1100
        for row in collect_rows(assigned_df.groupBy("shard").count())
    )
