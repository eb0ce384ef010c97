"""Test top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from loadcast.llm.block_search import BlockIndex, top_inner_products
from tests.comparison import values
from tests.llm.texts import table

SCHEMA = "vec_id long, embedding array<double>"
COLUMNS = ("query_id", "rank", "vec_id", "score")
INVALID_ROWS = [
    (900, None),
    (905, [1.0, None]),
    (910, [math.nan, 1.0]),
    (915, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(rows: list[tuple], query_ids: set[int], k: int) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    results = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in quantized if vec_id in query_ids
    }.items():
        scores = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in quantized
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(1 - 2**63, min(score, 2**63 - 1)), vec_id) for score, vec_id in scores
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("magnitude", "k"), [(0.02, 7), (1, 7), (1e4, 7), (1e7, 3), (1e30, 3), (1, 500)]
)
def test_search_matches_brute_force(spark, magnitude, k):
    vectors = (magnitude * np.random.default_rng(0).standard_normal((150, 5))).tolist()
    rows = [
        *enumerate(
            [*vectors, *[vectors[0]] * 60, [], [0.0] * 5, [1.0], [0.5] * 8], start=-20
        )
    ]
    rows += rows[:6]
    candidates_df = table(spark, rows + INVALID_ROWS, SCHEMA)
    result_df = top_inner_products(
        candidates_df.where("vec_id % 5 = 0"),
        candidates_df,
        k,
        block_rows=4,
        cell_rows=40,
    )
    assert values(result_df, *COLUMNS) == brute_force_top_k(
        rows, set(range(-20, 200, 5)), k
    )


def test_search_matches_brute_force_with_skewed_vec_id(spark):
    vectors = np.random.default_rng(1).standard_normal((450, 5)).tolist()
    rows = [(i if i < 300 else 7, vector) for i, vector in enumerate(vectors)]
    candidates_df = table(spark, rows, SCHEMA)
    result_df = top_inner_products(
        candidates_df.where("vec_id % 20 = 0"),
        candidates_df,
        9,
        block_rows=4,
        cell_rows=40,
    )
    assert values(result_df, *COLUMNS) == brute_force_top_k(
        rows, set(range(0, 300, 20)), 9
    )


def test_prunes_blocks_that_cannot_reach_top_k():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-50, 50, (100, 16)), 32, axis=0) + rng.integers(
        -2, 3, (3200, 16)
    )
    ids = np.arange(3200)
    index = BlockIndex(np.arange(3200), vectors.astype(float))
    result = index.search(ids[::100], vectors[::100].astype(float), 5)
    scores = vectors[::100] @ vectors.T
    scores[np.arange(32), ids[::100]] = -(10**9)
    assert (
        result["vec_id"].tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert index.blocks_scored < 0.05 * 32 * 100


@pytest.mark.parametrize("rows", [[], INVALID_ROWS, [(0, [1.0])]])
def test_returns_no_rows_without_valid_neighbors(spark, rows):
    assert (
        top_inner_products(
            table(spark, rows, SCHEMA), table(spark, rows, SCHEMA), 3
        ).collect()
        == []
    )
