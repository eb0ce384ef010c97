"""Tests for the column-wise BWT index and substring deduplication against brute-force references."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.llm.arrays import flatten_bytes
from loadcast.llm.column_bwt import CollectionIndex
from loadcast.llm.minimizers import MinimizerSplitter
from loadcast.llm.repeats import TaskLimits, remove_repeats
from tests.comparison import values
from tests.llm.plain import brute_force_window_dedup
from tests.llm.texts import documents, prose, with_edge_case_rows

TINY_LIMITS = TaskLimits(
    text_bytes=20_000,
    anchors=2000,
    pieces=2000,
    documents_of_one_anchor=8,
    indexed_strings=100,
    direct_boxes=1,
)


def removed(spark, rows: list[tuple], *args, **kwargs) -> Counter:
    result = remove_repeats(documents(spark, rows), *args, **kwargs).collect()
    return Counter(
        (row.doc_id, row.kept, tuple(map(tuple, row.removed))) for row in result
    )


@pytest.mark.parametrize(
    ("count", "length", "chunk_rows"),
    [(1, 5, 3), (7, 9, 1), (40, 12, 16), (3, 260, 1000)],
)
def test_index_sorts_all_suffixes(tmp_path, count, length, chunk_rows):
    strings = (
        np.random.default_rng(count)
        .choice([0, 1, 255], (count, length))
        .astype(np.uint8)
    )
    strings[-1] = strings[0]
    with CollectionIndex(strings, tmp_path.as_uri(), chunk_rows) as index:
        bwt, lcp = map(np.concatenate, zip(*index.chunks(), strict=True))
        positions = list(zip(*index.locate(np.arange(len(lcp))), strict=True))
    suffixes = sorted(
        (bytes(strings[row, start:]), row, start)
        for row in range(count)
        for start in range(length + 1)
    )
    assert positions == [(row, start) for _, row, start in suffixes]
    assert bwt.tolist() == [strings[row, start - 1] for _, row, start in suffixes]
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)),
    ]
    assert list(tmp_path.iterdir()) == []


@settings(deadline=None)
@given(
    texts=st.lists(st.text("ab", max_size=80), max_size=5),
    window=st.integers(1, 24),
    share=st.floats(0, 1),
)
def test_each_window_is_in_one_piece_and_determines_its_anchor(texts, window, share):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    pieces = MinimizerSplitter(window, max(1, round(share * window))).cut(data, offsets)
    windows = [
        (start + n, anchor)
        for _, start, count, anchor in zip(*pieces, strict=True)
        for n in range(count)
    ]
    assert [start for start, _ in windows] == [
        n for a, b in pairwise(offsets) for n in range(a, b - window + 1)
    ]
    window_anchors = {
        (bytes(data[start : start + window]), anchor) for start, anchor in windows
    }
    assert len(window_anchors) == len(dict(window_anchors))


@pytest.mark.parametrize("portions", [None, TINY_LIMITS])
def test_removes_exactly_the_repeated_bytes(spark, portions):
    passage = prose(-1, 40)
    phrase = prose(-5, 10)[:40]
    texts = [
        f"{prose(n, 15)} {passage if n % 2 else phrase} {prose(n + 500, 15, 'south')}"
        for n in range(90)
    ]
    edge_cases = [
        f"#{passage[:49]}#",
        f"%{passage[3:53]}%",
        passage[:30],
        passage[30:60],
        "b" + "a" * 300,
        prose(77) * 3,
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            *[texts[0]] * 30,
            *edge_cases,
            prose(77) * 2,
            prose(8, 8000),
            "~" + prose(8, 8000)[9:],
        ]
    )
    rows += [
        (-1, " ".join(f"{n} {prose(-7)[:55]}" for n in range(30))),
        *[(-2, prose(-8, 20))] * 30,
    ]
    random.Random(0).shuffle(rows)
    assert removed(spark, rows, portions=portions) == brute_force_window_dedup(rows, 50)


@pytest.mark.parametrize("length", [1, 14])
def test_overlapping_repeats_with_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (
            rng.randint(-(2**63), 2**63 - 1),
            "".join(rng.choices("ab", k=rng.randint(0, 90))),
        )
        for _ in range(80)
    ]
    assert removed(
        spark, rows, length, portions=TaskLimits(2000, 2000, 2000, 64)
    ) == brute_force_window_dedup(rows, length)


def test_result_is_unchanged_after_shuffle_output_loss(spark, losing_executors):
    rows = [
        (doc_id, f"{prose(doc_id % 60, 20)} {prose(doc_id, 20)}")
        for doc_id in range(300)
    ]
    assert removed(
        spark, rows, portions=TaskLimits(2000, 100, 100, direct_boxes=1)
    ) == brute_force_window_dedup(rows, 50)


def test_duplicates_with_null_id_are_unchanged(spark):
    rows = [*[(None, prose(1))] * 200, (1, prose(1)), (2, prose(1))]
    assert removed(spark, rows) == brute_force_window_dedup(rows, 50)


def test_removed_spans_can_extend_to_character_boundaries(spark):
    docs_df = documents(spark, [(1, "Āabcdé"), (2, "xŀabcdèy")])
    deduped_df = remove_repeats(docs_df, 4, whole_characters=True)
    assert values(deduped_df, "kept", "others.start") == [
        (b"xy", "clash"),
        ("Āabcdé".encode(), "clash"),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "short"), (2, "short")]])
def test_nothing_to_remove(spark, rows):
    assert removed(spark, rows) == brute_force_window_dedup(rows, 50)
