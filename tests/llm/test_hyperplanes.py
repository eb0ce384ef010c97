"""Test similar-vector grouping against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from loadcast.llm.hyperplanes import MISS_RATE, HashTables, group_similar_vectors
from tests.comparison import values
from tests.llm.plain import min_component_ids
from tests.llm.texts import table

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_counts_each_edge_once_in_chains_and_dense_clusters(spark, as_if_large):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((300, 24))
    angles = np.arange(14)[:, None] * 0.19
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    cluster = base[0] + 0.03 * rng.standard_normal((400, 24))
    vectors = np.vstack(
        [
            base,
            base + 0.2 * rng.standard_normal(base.shape),
            chain,
            cluster,
            cluster[:50],
            3 * base[:20],
        ]
    )
    labels = np.where(np.arange(len(vectors)) % 100 == 99, 1, 0)
    ids = rng.permutation(len(vectors)).tolist()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    df = table(spark, zip(ids, vectors.tolist(), labels.tolist(), strict=True), SCHEMA)
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        min_component_ids(ids, adjacency),
        strict=True,
    )
    assert Counter(map(tuple, group_similar_vectors(df).collect())) == Counter(expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (12, [1.0], None),
        (13, [1.0], None),
    ]
    similar_rows = [
        (None, [1.0], 1),
        (20, [1e300, 0.0], 1),
        (21, [1e-300], 1),
        (21, [1e-300], 1),
    ]
    actual = values(
        group_similar_vectors(table(spark, rows + similar_rows, SCHEMA)),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual == [
        (None, 3, 20),
        *((vec_id, 0, vec_id) for vec_id in range(14)),
        (20, 3, 20),
        (21, 3, 20),
        (21, 3, 20),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_similar_vectors(table(spark, [], SCHEMA)).isEmpty()


@pytest.mark.parametrize("n_vectors", [10, 10**5, 10**10])
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    orthonormal_bases = np.linalg.qr(
        np.random.default_rng(0).standard_normal((2000, 64, 2))
    )[0]
    left = orthonormal_bases[..., 0]
    right = orthonormal_bases @ [0.98, math.sqrt(1 - 0.98**2)]
    hash_tables = HashTables.sized(n_vectors, 0.98, MISS_RATE)
    assert (hash_tables.signatures(left) == hash_tables.signatures(right)).any(
        axis=1
    ).mean() >= 0.998
