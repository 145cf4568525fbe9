"""Tests that the Bloom filter has no false negatives and few false positives."""

import pytest
from pyspark.sql import functions as F

from payloom.llm import bloom
from tests.support import physical_plan


def make_hashed_df(spark, num_rows):
    return spark.range(num_rows).select(
        "id", F.xxhash64("id").alias("hash"), F.lit(0).alias("bits")
    )


@pytest.mark.parametrize(
    ("blocks", "most_strays"), [(2**21, 5), (5000, 400), (2000, 3000), (1, 200_000)]
)
def test_no_false_negatives_at_any_saturation(spark, monkeypatch, blocks, most_strays):
    monkeypatch.setattr(bloom, "_BLOCKS", blocks)
    filtered_df = bloom.apply_bloom_filter(
        make_hashed_df(spark, 210_000), make_hashed_df(spark, 10_000)
    )
    assert "BroadcastHashJoin" in physical_plan(filtered_df)
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < 10_000), F.count_if(F.col("id") >= 10_000)
    ).first()
    assert true_positives == 10_000 and false_positives <= most_strays


def test_empty_filter_rejects_all_rows(spark):
    assert (
        bloom.apply_bloom_filter(
            make_hashed_df(spark, 100), make_hashed_df(spark, 0)
        ).count()
        == 0
    )
