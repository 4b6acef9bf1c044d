"""Tests for shard assignment against sequential consistent hashing with bounded loads."""

import zlib
from bisect import bisect_left
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from tablewarden.llm import queries
from tablewarden.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    deduplicate_by_id,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import read_input_rows, collect_sorted


def assert_balanced_and_contiguous(assignments, num_shards):
    loads = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1


@pytest.mark.parametrize("slack, capacity", [(0, 200), (0.25, 250)])
def test_hot_key_overflows_to_next_available_shard_on_ring(
    spark, as_if_large, slack, capacity
):
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )
    ring = collect_sorted(
        spark.range(5)
        .selectExpr("id", "explode(sequence(0L, 3L))")
        .selectExpr("xxhash64(id, col)", "id")
    )
    loads, expected = Counter(), []
    hashed_rows = collect_sorted(docs_df, F.xxhash64("text"), "doc_id")
    for node, _, doc_id in sorted(
        (bisect_left(ring, (key_hash,)) % 20, key_hash, doc_id)
        for key_hash, doc_id in hashed_rows
    ):
        shard = next(
            shard
            for ring_index in count(node)
            if loads[shard := ring[ring_index % 20][1]] < capacity
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assert collect_sorted(
        assign_shards(docs_df, 5, slack=slack, virtual_nodes=4)
    ) == sorted(expected)


def test_adding_shard_causes_limited_reassignment(spark):
    docs_df = spark.range(9000).selectExpr("id AS doc_id")
    before, after = (
        dict(
            collect_sorted(
                assign_shards(docs_df, num_shards, key="doc_id"), "doc_id", "shard"
            )
        )
        for num_shards in (8, 9)
    )
    assert 1000 <= sum(before[doc_id] != after[doc_id] for doc_id in before) < 1600


def test_sample_shards_are_balanced_by_row_count(spark, sample_dir):
    assignments_df = queries.document_shards(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(sample_dir, "documents")
    }
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert collect_sorted(assignments_df.drop("shard", "slot")) == expected
    assert_balanced_and_contiguous(collect_sorted(assignments_df, "shard", "slot"), 8)


def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    write_shards(docs_df, assign_shards(docs_df, 3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, "doc_id", "text", "lang", "source") == sorted(
        deduplicate_by_id(make_edge_case_rows()).values()
    )
    assert_balanced_and_contiguous(collect_sorted(written_df, "shard", "slot"), 3)
    assert assign_shards(documents(spark, []), 8).isEmpty()
