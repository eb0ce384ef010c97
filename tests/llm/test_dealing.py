"""Test that hash buckets are bounded in size and assigned by key where possible."""

from collections import Counter

from pyspark.sql.functions import col, when, xxhash64

from loadcast.llm.dealing import assign_hash_buckets
from tests.comparison import values


def test_spreads_hot_key_across_buckets(spark, as_if_large):
    df = spark.range(6000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    bucketed_df, n_buckets = assign_hash_buckets(df, xxhash64("key"), 100, "group")
    assignments = values(bucketed_df, "id", "group")
    bucket_sizes = Counter(bucket for _, bucket in assignments)
    assert bucketed_df.columns == ["id", "key", "group"]
    assert [row_id for row_id, _ in assignments] == list(range(6000))
    assert sorted(bucket_sizes) == list(range(n_buckets)) == list(range(60))
    assert max(bucket_sizes.values()) < 150


def test_buckets_are_independent_of_partitioning_without_hot_keys(spark):
    input_dfs = spark.range(500), spark.range(500).repartition(3)
    expected, actual = (
        values(assign_hash_buckets(df, xxhash64("id"), 100, "group")[0], "id", "group")
        for df in input_dfs
    )
    assert expected == actual
