"""Tests for shard balance, contiguous positions and limited data movement during rebalancing."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from wardlight.llm import queries, sharding


def create_sized_records_df(spark, count):
    return spark.range(count).selectExpr(
        "id AS doc_id", "pmod(hash(id), 1000) + 1 AS size"
    )


def assert_contiguous_positions(assignments):
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_splits_corpus_into_eight_shards_balanced_by_bytes(spark, corpus_dir):
    rows = queries.document_shards(spark, corpus_dir).collect()
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], len(doc["text"].encode()) + 1, zlib.crc32(doc["text"].encode()))
        for doc in docs
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)


def test_rebalance_updates_slot_map_and_retains_version_history(spark, tmp_path):
    records_df = create_sized_records_df(spark, 50_000)
    map_dir = str(tmp_path)
    initial_map = sharding.rebalance(records_df, map_dir, 8)
    assert (
        sharding.rebalance(records_df, map_dir, 8) == initial_map
        and initial_map.version == 1
    )

    scaled_up_map = sharding.rebalance(records_df, map_dir, 9)
    moved_slots = scaled_up_map.moved_since(initial_map)
    assert scaled_up_map.version == 2 and len(moved_slots) < 4096 / 8
    assert Counter(scaled_up_map.shard_of_slot[slot] for slot in moved_slots)[
        8
    ] > 0.95 * len(moved_slots)
    shard_sizes = [
        row[1]
        for row in records_df.groupBy(scaled_up_map.shard("doc_id"))
        .sum("size")
        .collect()
    ]
    assert len(shard_sizes) == 9 and max(shard_sizes) < 1.003 * min(shard_sizes)

    scaled_down_map = sharding.rebalance(records_df, map_dir, 3)
    assert set(scaled_down_map.shard_of_slot) == {0, 1, 2}
    assert (
        sharding.read_slot_map(spark, map_dir) == scaled_down_map
        and sharding.read_slot_map(spark, map_dir, 1) == initial_map
    )


def test_oversized_record_gets_nearly_dedicated_shard(spark, tmp_path):
    records_df = create_sized_records_df(spark, 2000).union(
        spark.sql("SELECT -1L, 5000000")
    )
    sharded_df = sharding.shard_records(records_df, str(tmp_path), 4)
    *other_sizes, largest_size = sorted(
        row[1] for row in sharded_df.groupBy("shard").sum("size").collect()
    )
    assert largest_size < 5_010_000 and max(other_sizes) < 1.01 * min(other_sizes)


def test_assigns_all_edge_case_and_duplicate_rows_to_shards(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *["a copy"] * 600]),
        (3, "again"),
        (3, "again"),
        (None, "no id"),
    ]
    records_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "size", sharding.record_size()
    )
    sharded_rows = sharding.shard_records(records_df, str(tmp_path), 3).collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in sharded_rows],
        [(k, len((t or "").encode()) + 1) for k, t in rows],
    )
    assert_contiguous_positions((row.shard, row.position) for row in sharded_rows)
    assert (
        min(Counter(row.shard for row in sharded_rows).values()) > 180
        and sharded_rows[0].group == "extra"
    )


def test_empty_input_returns_no_rows_and_writes_balanced_slot_map(spark, tmp_path):
    assert sharding.shard_records(
        create_sized_records_df(spark, 0), str(tmp_path), 8
    ).isEmpty()
    assert set(
        Counter(sharding.read_slot_map(spark, str(tmp_path)).shard_of_slot).values()
    ) == {512}


def test_reads_existing_slot_partitions_after_rebalance(spark, tmp_path):
    records_df = create_sized_records_df(spark, 500)
    path = str(tmp_path / "slots")
    sharding.write_slots(
        records_df, sharding.rebalance(records_df, str(tmp_path), 2, slots=16), path
    )
    scaled_up_map = sharding.rebalance(records_df, str(tmp_path), 3)
    shard_df = sharding.read_shard(spark, path, scaled_up_map, 2)
    assert_same_rows(
        shard_df.drop("virtual_slot"),
        records_df.filter(scaled_up_map.shard("doc_id") == 2),
    )
    assert "PartitionFilters: [virtual_slot" in get_physical_plan(shard_df)
