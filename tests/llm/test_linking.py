"""Test that each pair in a bucket is compared exactly once, regardless of how the bucket is split."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.llm.linking import BucketSplitConfig, link_within_buckets
from tests.comparison import values


@pytest.mark.parametrize(
    "slicing",
    [
        BucketSplitConfig(10_000, crowded=10_000),
        BucketSplitConfig(1500, spread=1),
        BucketSplitConfig(100),
    ],
)
def test_compares_each_pair_in_bucket_once(spark, slicing):
    def build_all_pairs_matcher(tiles):
        def match(left: slice, right: slice):
            left_idx, right_idx = np.mgrid[left, right]
            return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]

        return match

    members_df = spark.range(2600).selectExpr(
        "id DIV 2500 AS bucket",
        "if(id < 2500, 2500, NULL) AS n_members",
        "id AS node",
        "1L AS copies",
    )
    degrees_df = (
        link_within_buckets(members_df, build_all_pairs_matcher, slicing)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    assert values(degrees_df.groupBy("n_links").count(), "n_links", "count") == [
        (99, 100),
        (2499, 2500),
    ]
