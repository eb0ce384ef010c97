"""Tests for tables bucketed by a salted key."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from loadcast.operators.joins import skew_join
from loadcast.operators.slices import (
    MIN_BUCKETS,
    SALT_COLUMN,
    STORED_BYTES_PER_BUCKET,
    estimate_bucket_count,
    materialize_salted,
)
from loadcast.sources.release import Release
from loadcast.sources.tables import Table
from loadcast.sources.warehouse import Warehouse

SLICED_TABLE = Table(
    "sliced",
    f"id bigint, owner bigint, {SALT_COLUMN} int",
    bucketed_by=("owner", SALT_COLUMN),
)


@pytest.fixture
def rows(spark):
    return spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS owner"
    )


@pytest.fixture
def owners(spark):
    return spark.range(30).selectExpr("id % 20 AS owner", "id AS label")


def test_salting_distributes_hot_and_null_keys_and_preserves_join_results(
    rows, owners, as_if_large
):
    salted_df = materialize_salted(rows, "owner", 8)
    assert (
        salted_df.groupBy(input_file_name(), "owner")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )
    for how in ("inner", "left"):
        expected_df = rows.join(owners, "owner", how)
        actual_df = skew_join(salted_df, owners, "owner", how).select(
            expected_df.columns
        )
        assert sorted(actual_df.collect(), key=str) == sorted(
            expected_df.collect(), key=str
        )


def test_retry_reuses_completed_buckets(
    spark, books, output, rows, owners, as_if_large
):
    source = Warehouse(spark, books())
    Release(source, output, "job", [5]).compute_bucketed(
        SLICED_TABLE, lambda: materialize_salted(rows, "owner", 5), 5
    )
    retry_release = Release(source, output, "job", [5])
    retry_release.compute_bucketed(
        SLICED_TABLE, lambda: pytest.fail("computed again"), 5
    )
    joined_df = skew_join(retry_release.publish().read(SLICED_TABLE), owners, "owner")
    assert joined_df.count() == rows.join(owners, "owner").count()


def test_bucket_count_scales_with_input_size(spark):
    ten_bucket_df = spark.range(10 * STORED_BYTES_PER_BUCKET // 8)
    assert estimate_bucket_count(spark.range(1)) == MIN_BUCKETS
    assert estimate_bucket_count(ten_bucket_df, ten_bucket_df) == 20
