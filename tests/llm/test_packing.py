"""Test tokenization against the reference tokenizer, and bin completion against exhaustive search."""

import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from loadcast.llm import word_cache
from loadcast.llm.bin_completion import best_fit, lower_bound, pack
from loadcast.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    byte_level_encoder,
    pack_pieces,
    tokenize_into_pieces,
)
from loadcast.llm.tasks import create_local_df
from tests.llm.texts import documents, prose, with_edge_case_rows

FRAGMENTS = [
    *" \n\t\r'.,|<>sSt1é漢 \u0085 　\x1c",
    "ll",
    "re",
    "the",
    "<|endoftext|>",
    "  ",
]


@pytest.fixture(scope="module")
def definition() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def cached_ids(definition):
    encoder = byte_level_encoder(definition)

    def encode(texts: list[str]) -> list[list[int]]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]

    return encode


@cache
def fewest_bins(sizes: tuple[int, ...], capacity: int, room: int = 0) -> int:
    bin_counts = []
    for i, size in enumerate(sizes):
        needs_bin = size > room
        remaining = sizes[:i] + sizes[i + 1 :]
        bin_counts.append(
            needs_bin
            + fewest_bins(remaining, capacity, (capacity if needs_bin else room) - size)
        )
    return min(bin_counts, default=0)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_cached_encoder_matches_reference_tokenizer(cached_ids, plain_ids, texts):
    assert cached_ids(texts) == list(map(plain_ids, texts))


def test_full_cache_does_not_change_token_ids(definition, plain_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 40)
    encoder = byte_level_encoder(definition)
    for text in map(prose, range(10)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


@settings(deadline=None, max_examples=300)
@given(
    sizes=st.lists(st.integers(1, 30), max_size=11)
    | st.lists(st.integers(6, 15), max_size=11)
)
def test_packing_is_optimal_for_small_inputs(sizes):
    bins = pack(sizes, 30)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert lower_bound(sizes, 30) <= len(bins) == fewest_bins(tuple(sorted(sizes)), 30)


def test_bin_completion_uses_fewer_bins_than_best_fit():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert (len(best_fit(sizes, 100)), len(pack(sizes, 100))) == (110, 90)


def test_returns_valid_packing_when_step_limit_is_reached():
    sizes = random.Random(1).choices(range(250, 500), k=300)
    for steps in (0, 1, 5):
        bins = pack(sizes, 1000, steps_per_item=steps)
        assert Counter(size for bin_items in bins for size in bin_items) == Counter(
            sizes
        )
        assert max(map(sum, bins)) <= 1000
        assert len(bins) <= len(best_fit(sizes, 1000))


def test_packs_each_token_into_exactly_one_sequence(spark, plain_ids):
    boundary_texts = [" the" * 63, " the" * 64, " the" * 127]
    rows = with_edge_case_rows(
        [*(prose(seed, seed) for seed in range(60)), prose(0, 20_000), *boundary_texts]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), capacity=64),
        capacity=64,
        pool_pieces=200,
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*plain_ids(text), 0]
        ends = range(len(ids), 0, -64)[::-1]
        expected.update(
            (doc_id, i, max(end - 64, 0), tuple(ids[max(end - 64, 0) : end]))
            for i, end in enumerate(ends)
        )
    pieces = packed_df.collect()
    assert (
        Counter(
            (p.doc_id, p.piece, p.start, tuple(np.frombuffer(p.ids, "<u4")))
            for p in pieces
        )
        == expected
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    assert all(
        sequences[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)] == p.ids
        for p in pieces
    )
    assert len(sequences) < 1.02 * sum(piece.length for piece in pieces) / 64


@pytest.mark.parametrize("doc_id", [None, 7])
def test_packing_stays_optimal_across_pools_with_skewed_doc_id(spark, doc_id):
    rows = [(i, 0, 7) for i in range(2000)] + [(doc_id, 0, 3)] * 1000
    packed_df = pack_pieces(
        create_local_df(spark, rows, "doc_id long, piece int, length long"),
        capacity=10,
        pool_pieces=200,
    )
    pieces = packed_df.collect()
    assert Counter(piece[:3] for piece in pieces) == Counter(rows)
    assert len({piece.sequence_id for piece in pieces}) == 2000


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).isEmpty()


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="1 to 8 tokens"):
        pack_pieces(
            create_local_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"),
            capacity=8,
        ).collect()
