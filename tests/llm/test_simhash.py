"""Tests for SimHash fingerprinting and clustering against reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from loadcast.llm.covering import Segment, choose_cheapest_covering, build_covering
from loadcast.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from tests.comparison import values
from tests.llm.plain import min_component_ids, reference_fingerprint
from tests.llm.texts import documents, prose, table, with_edge_case_rows


def brute_force_clusters(
    ids: list, fingerprints: list[int], max_distance: int
) -> Counter:
    fingerprints = np.array(fingerprints, np.uint64)
    components = min_component_ids(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return Counter(
        zip(ids, fingerprints.view(np.int64).tolist(), components, strict=True)
    )


def flip_random_bits(value: int, n_bits: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_documents_are_clustered_by_full_text(spark):
    near_duplicates = [f"{prose(1, 400)} {suffix}" for suffix in range(20)]
    rows = with_edge_case_rows(
        [
            *map(prose, range(30)),
            *near_duplicates,
            prose(1, 400).upper(),
            prose(2, 60_000),
        ]
    )
    expected = brute_force_clusters(
        [doc_id for doc_id, _ in rows],
        [reference_fingerprint(text) for _, text in rows],
        4,
    )
    assert (
        Counter(map(tuple, group_near_duplicates(documents(spark, rows)).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "n_segments"), [(4, 4), (4, 3), (4, 2), (1, 1)]
)
def test_every_covering_matches_brute_force_clusters(
    spark, as_if_large, max_distance, n_segments
):
    rng = random.Random(n_segments)
    originals = [rng.getrandbits(64) for _ in range(300)]
    perturbed = [
        flip_random_bits(original, max_distance + i % 2, rng)
        for i, original in enumerate(originals)
    ]
    skewed = [rng.getrandbits(28) for _ in range(400)]
    fingerprints = [*originals, *perturbed, *skewed, 0, 2**64 - 1]
    df = table(
        spark,
        enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "doc_id long, fingerprint long",
    )
    clusters_df = group_fingerprints(
        df, max_distance, build_covering(max_distance, n_segments)
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(
        list(range(len(fingerprints))), fingerprints, max_distance
    )


def test_anchors_form_code_with_covering_radius_one(spark):
    flips = (
        spark.range(128)
        .select("id", Segment(0, 7, 1).flips_to_anchors(col("id")))
        .collect()
    )
    anchors = {bits ^ masks[0] for bits, masks in flips}
    assert len(anchors) == 16
    for bits, masks in flips:
        assert masks[0].bit_count() <= 1
        assert {bits ^ mask for mask in masks} == {
            anchor for anchor in anchors if (anchor ^ bits).bit_count() <= 2
        }


def test_more_fingerprints_use_wider_segments():
    assert [len(choose_cheapest_covering(4, 10**power)) for power in (0, 8, 11)] == [
        3,
        3,
        2,
    ]


def test_keeps_one_row_per_cluster(spark):
    docs_df = documents(
        spark,
        [
            (3, prose(1)),
            (3, prose(1)),
            (5, prose(1)),
            (4, prose(2)),
            (None, prose(2)),
            (7, None),
            (8, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [(None,), (3,), (4,), (7,)]


def test_empty_input_has_no_clusters(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
