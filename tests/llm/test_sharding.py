"""Tests for k-d tree sharding: balance, locality and slot assignment."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, get, lit

from loadcast.llm.sharding import assign_shards, write_shards
from loadcast.session import overridden
from tests.comparison import values
from tests.llm.texts import documents, prose, table, with_edge_case_rows

SCHEMA = "doc_id long, text string, x double, y double"


def group_by_shard(assignments_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in assignments_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_grid_is_split_recursively_along_widest_dimension(spark):
    grid_df = table(
        spark,
        [(8 * x + y, f"{x}{y}.", x, 1000.0 * y) for x in range(8) for y in range(8)],
        SCHEMA,
    )
    shards = group_by_shard(assign_shards(grid_df, ["x", "y"], target_bytes=64))
    quadrants = {
        shard: {(row.doc_id // 32, row.doc_id % 8 // 4) for row in rows}
        for shard, rows in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_median_split_is_byte_weighted_and_colocates_duplicates(spark, output):
    rows = [
        (0, "x" * 11, 0.0, None),
        (1, "a", 1.0, None),
        *((n, str(n), n, None) for n in range(2, 10)),
        (10, "a", 99, None),
    ]
    docs_df = table(spark, rows, SCHEMA)
    assignments_df = assign_shards(docs_df, ["y", "x"], shards=2)
    assert values(assignments_df.where("shard = 0"), "slot", "doc_id") == [
        (0, 0),
        (1, 1),
        (2, 10),
    ]
    write_shards(docs_df, assignments_df, output)
    assert [
        row.doc_id for row in spark.read.parquet(f"{output}/shard=0").collect()
    ] == [0, 1, 10]


def test_multiple_tasks_write_one_shard_in_slot_order(spark, output):
    docs_df = table(
        spark, [(doc_id, str(doc_id), 0.0, 0.0) for doc_id in range(400)], SCHEMA
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(docs_df, assign_shards(docs_df, ["x"], shards=1), output)
    files = sorted(Path(output, "shard=0").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(400))


def test_shards_are_balanced_with_edge_cases_and_duplicate_skew(spark, as_if_large):
    rows = with_edge_case_rows([prose(max(i, 500), 30) for i in range(1500)])
    coordinate = get(
        lit([None, float("nan"), float("-inf"), 1e308, -1e308, 0.0]), col("doc_id") % 6
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        shards = group_by_shard(
            assign_shards(
                documents(spark, rows).withColumn("x", coordinate),
                ["size", "x"],
                shards=3,
            )
        )
    actual = Counter(
        (row.doc_id, row.size, row.text_crc32)
        for shard_rows in shards.values()
        for row in shard_rows
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(3)]
    assert max(sizes) - min(sizes) <= max(len(text) for _, text in encoded) + 1


@pytest.mark.parametrize("n_rows", [0, 1])
def test_fewer_rows_than_shards(spark, n_rows):
    assert (
        assign_shards(
            table(spark, [(1, None, None, None)] * n_rows, SCHEMA), ["x"], shards=2
        ).count()
        == n_rows
    )


def test_requires_either_target_bytes_or_shards(spark):
    with pytest.raises(ValueError, match="either target_bytes or shards"):
        assign_shards(table(spark, [], SCHEMA), ["x"])
