"""Tests for the relational operators: correctness against brute-force results and handling of data skew."""

import random
import statistics
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from loadcast.operators.graphs import connected_components, find_roots
from loadcast.operators.joins import skew_join, lookup_join
from loadcast.operators.medians import compute_medians
from loadcast.operators.merge import (
    get_latest_changes,
    replace_rows,
    update_rows,
    upsert_rows,
)
from loadcast.operators.ordered import OrderedGroups
from loadcast.operators.sizes import fits_broadcast
from loadcast.operators.skew import HOT_KEY_ROWS_CONF, find_hot_keys
from loadcast.session import overridden
from loadcast.sources.scratch import materialize
from tests.comparison import values

SKEWED_ROW_COUNT = 240_000
HYPOTHESIS_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
GROUP_KEYS = st.sampled_from(["hot", "hot", "hot", None, None, "a", "b", "c"])


@pytest.fixture
def frame(spark):
    def create_df(schema: str, *rows: tuple):
        names = [column.split()[0] for column in schema.split(",")]
        return spark.createDataFrame(
            pa.table(dict(zip(names, zip(*rows, strict=True), strict=True))), schema
        )

    return create_df


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a materialized DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 20_000 + 1)
    return materialize(
        spark.range(0, SKEWED_ROW_COUNT, 1, 16).withColumns(
            {"key": key, "load": xxhash64("id")}
        )
    )


@pytest.fixture
def small_cluster(spark):
    """Lower Spark's thresholds so the skewed test data behaves like a terabyte-scale dataset."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.files.minPartitionNum": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        HOT_KEY_ROWS_CONF: "10000",
    }
    with overridden(spark, conf_overrides):
        yield


def get_max_task_share(df) -> float:
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(xxhash64(*df.columns)))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == SKEWED_ROW_COUNT
    return max(row[1] for row in partition_stats) / SKEWED_ROW_COUNT


def test_lookup_join_splits_hot_key_across_partitions_unlike_plain_join(
    skewed, small_cluster
):
    key_counts_df = skewed.groupBy("key").count()
    assert get_max_task_share(skewed.join(key_counts_df, "key")) > 0.33
    assert get_max_task_share(lookup_join(skewed, key_counts_df, "key")) < 0.1


def test_skew_join_keeps_partitions_balanced_without_aqe_skew_handling(
    spark, skewed, small_cluster
):
    key_counts_df = materialize(skewed.groupBy("key").count())
    assert list(find_hot_keys(skewed, col("key"))) == [0]
    with overridden(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        assert get_max_task_share(skew_join(skewed, key_counts_df, "key")) < 0.1


def test_row_numbering_distributes_hot_key_across_tasks(skewed, small_cluster):
    numbered_df = OrderedGroups.of(skewed, ["key"], ["id"]).with_position("place").rows
    assert get_max_task_share(numbered_df) < 0.15
    assert numbered_df.where(
        (col("key") == 0) & (col("place") != col("id") / 3 + 1)
    ).isEmpty()


def test_fits_broadcast_respects_size_threshold(spark, skewed):
    joined_df = skewed.join(skewed.groupBy("key").count(), "key")
    assert fits_broadcast(joined_df)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert not fits_broadcast(joined_df)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(GROUP_KEYS, st.none() | st.integers(-9, 9)), min_size=40, max_size=80
    )
)
def test_window_operations_on_split_groups_match_brute_force(
    frame, as_if_large, samples
):
    rows = [(group, index, amount) for index, (group, amount) in enumerate(samples)]
    result = (
        OrderedGroups.of(
            frame("key string, at bigint, amount bigint", *rows), ["key"], ["at"]
        )
        .with_sum_before(total="amount")
        .with_max_before(highest="amount")
        .where(col("at") % 7 < 2)
        .with_previous(before="at")
        .with_next(after="at")
    )
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        amounts = {index: amount for _, index, amount in group_rows}
        padded_indices = [None, *(index for index in amounts if index % 7 < 2), None]
        for prev_index, index, next_index in zip(
            padded_indices, padded_indices[1:], padded_indices[2:], strict=False
        ):
            preceding = [
                amount
                for i, amount in amounts.items()
                if i < index and amount is not None
            ]
            expected.append(
                (
                    index,
                    sum(preceding),
                    max(preceding, default=None),
                    prev_index,
                    next_index,
                )
            )
    assert values(result.rows, "at", "total", "highest", "before", "after") == sorted(
        expected
    )


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(
        st.tuples(GROUP_KEYS, st.integers(-30, 30)),
        st.integers(1, 3),
        min_size=30,
        max_size=60,
    )
)
def test_medians_are_exact(frame, as_if_large, counts):
    histogram_df = frame(
        "key string, value bigint, count bigint",
        *((*bucket, n) for bucket, n in counts.items()),
    )
    expected = {
        key: statistics.median(
            value
            for (group, value), n in counts.items()
            if group == key
            for _ in range(n)
        )
        for key, _ in counts
    }
    input_df = histogram_df.select("key", "value", explode(sequence(lit(1), "count")))
    assert (
        dict(
            values(
                compute_medians(input_df, ["key"], col("value"), "median"),
                "key",
                "median",
            )
        )
        == expected
    )


def test_roots_are_found_at_any_depth(frame):
    chain = random.Random(0).sample(range(1000), 70)
    edges = [(child, parent) for parent, child in pairwise(chain)] + [
        (2000, chain[3]),
        (2001, chain[3]),
        (-1, -2),
    ]
    expected = [(node, chain[0], depth) for depth, node in enumerate(chain) if depth]
    expected += [(2000, chain[0], 4), (2001, chain[0], 4), (-1, -2, 1)]
    assert values(
        find_roots(frame("node bigint, parent bigint", *edges)), "node", "root", "depth"
    ) == sorted(expected)


def test_connected_components_handles_path_cycle_and_star_graphs(frame):
    path = random.Random(0).sample(range(100), 100)
    cycle = [200, 203, 201, 204, 202, 200]
    edges = [
        *pairwise(path),
        *pairwise(cycle),
        *((399, leaf) for leaf in range(300, 399)),
    ]
    edges_df = frame(
        "node bigint, lower bigint", *((max(edge), min(edge)) for edge in edges)
    )
    expected = [
        (node, node // 100 * 100)
        for node in [*range(1, 100), *range(201, 205), *range(301, 400)]
    ]
    assert values(connected_components(edges_df), "node", "lowest") == expected


def test_lookup_join_matches_null_keys_only_when_enabled(frame):
    df = frame("key bigint", (None,), (0,))
    lookup_df = frame("key bigint, found string", (None, "null"))
    assert values(lookup_join(df, lookup_df, "key"), "key", "found") == [
        (None, None),
        (0, None),
    ]
    assert values(
        lookup_join(df, lookup_df, "key", match_nulls=True), "key", "found"
    ) == [(None, "null"), (0, None)]


def test_merge_operators_treat_nulls_as_regular_values(frame):
    schema = "key bigint, a string, b string"
    columns = ("key", "a", "b")
    target_df = frame(schema, (1, "old", None), (2, "old", "old"))
    source_df = frame(schema, (1, None, "new"), (3, "new", "new"))
    updated = (1, None, "new")
    unchanged = (2, "old", "old")
    inserted = (3, "new", "new")
    assert values(update_rows(target_df, source_df, ["key"]), *columns) == [
        updated,
        unchanged,
    ]
    assert values(replace_rows(target_df, source_df, ["key"]), *columns) == [
        updated,
        unchanged,
        inserted,
    ]
    assert values(
        get_latest_changes([source_df, target_df, source_df], ["key"]), *columns
    ) == [updated, unchanged, inserted]
    assert values(upsert_rows(target_df, source_df, ["key"], keep=["b"]), *columns) == [
        (1, None, None),
        unchanged,
        inserted,
    ]
