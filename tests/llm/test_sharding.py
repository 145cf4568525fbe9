"""Tests for contiguous, size-balanced sharding and the underlying ordered scans."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from payloom.llm import queries
from payloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_df, sample_documents
from tests.support import assert_same_rows, sample_data, tuples_of


def reference_shard_assignments(sizes, num_shards):
    offset = 0
    total_size = sum(sizes)
    row_counts = Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        yield shard, row_counts[shard]
        row_counts[shard] += 1
        offset += size


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_splits_sample_into_balanced_shards(spark, configure, natively, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    documents = [(doc_id, text.encode()) for doc_id, text in sorted(sample_documents())]
    sizes = [len(content) + 1 for _, content in documents]
    expected = [
        (doc_id, size, zlib.crc32(content), "bytes", *assignment, None)
        for (doc_id, content), size, assignment in zip(
            documents, sizes, reference_shard_assignments(sizes, 16)
        )
    ]
    assert (
        tuples_of(natively(queries.balanced_shards(spark, sample_data("sf0.01"))))
        == expected
    )
    for shard in range(16):
        assert abs(
            sum(row[1] for row in expected if row[4] == shard) - sum(sizes) / 16
        ) < max(sizes)


def test_assigns_slots_and_preserves_other_columns_for_edge_cases(spark):
    documents_df = make_df(spark, EDGE_CASE_DOCUMENTS)
    sharded_df = assign_shards(documents_df, 4)
    assert sharded_df.columns == documents_df.columns
    rows = tuples_of(
        sharded_df, "shard", "slot", "size", "doc_id", "text", "a.b", "key"
    )
    assert [row[:2] for row in rows] == list(
        reference_shard_assignments([row[2] for row in rows], 4)
    )
    assert [row[3] for row in rows] == [None, None, -7, 1, 2, 3, 4, 5, 5, 5, 2**62]
    expected = [
        (len((text or "").encode()) + 1, doc_id, text, "clash", "clash")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([row[2:] for row in rows], expected)
    assert tuples_of(assign_shards(make_df(spark, []), 4)) == []


def test_distributes_duplicate_rows_across_partitions_and_shards(spark, tmp_path):
    duplicates_df = make_df(spark, [(1, "same")] * 600).select("doc_id", "text")
    partition_counts_df = (
        assign_shards(duplicates_df, 3)
        .groupBy(F.spark_partition_id())
        .agg(F.count("slot").alias("rows"))
    )
    assert max(tuples_of(partition_counts_df, "rows")) < (300,)
    write_shards(duplicates_df, str(tmp_path / "shards"), 3)
    for shard in range(3):
        slots = tuples_of(
            spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}")), "slot"
        )
        assert slots == [(slot,) for slot in range(200)]
