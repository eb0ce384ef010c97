"""Train word vectors with random indexing and pool them into one vector per document.

Every word has a sparse random index vector, with a few signed entries for its spelling and a few for
its shape (case, last character and length). A word's context vector is the sum of its neighbours'
index vectors over the whole corpus (Sahlgren, "An Introduction to Random Indexing", 2005). Words are
hashed into a fixed number of slots, so the model size is independent of the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.arrays import (
    flatten_bytes,
    mix64,
    rebatch_by_text_size,
    find_true_runs,
    sliding_uint64_words,
)
from loadcast.llm.tasks import Batches, Columns, map_batches, to_utf8_bytes

N_SLOTS = 1 << 15
VECTOR_DIM = 64
CONTEXT_RADIUS = 2
N_FEATURES = VECTOR_DIM + CONTEXT_RADIUS + 2

_NONZEROS_PER_VECTOR = 2
_SLICE_BYTES = 1 << 19
_WORDS_PER_BATCH = 4096
_AXIS_COLUMNS = [f"axis{i}" for i in range(VECTOR_DIM)]


def _build_byte_class_table(*classes: str) -> np.ndarray:
    """Build a lookup table from each byte to its one-based character class, or 0 if it has none."""
    table = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(classes, 1):
        table[list(chars.encode())] = class_id
    return table


_IS_SPACE = _build_byte_class_table(string.whitespace).astype(bool)
_FIRST_BYTE_CLASS = _build_byte_class_table(
    string.ascii_uppercase, string.digits, string.punctuation
)
_LAST_BYTE_CLASS = _build_byte_class_table(
    string.ascii_uppercase + string.digits, string.punctuation, ".,;:"
)
_N_WORD_SHAPES = 64


@dataclass(frozen=True)
class WordVectors:
    """One unit vector per slot, combining its index vector with its context minus the mean context direction."""

    table: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> WordVectors:
        """Fit word vectors by summing contexts within ``CONTEXT_RADIUS`` words over every ``text``.

        Each task computes partial sums, which Spark then aggregates. The sums are integers, so the
        result does not depend on partitioning.
        """
        schema = ", ".join(f"{column} long" for column in ["slot", *_AXIS_COLUMNS])
        partial_sums = map_batches(
            documents.select(to_utf8_bytes("text")), _sum_contexts, schema
        )
        sums = (
            partial_sums.groupBy("slot")
            .agg(*(F.sum(axis).alias(axis) for axis in _AXIS_COLUMNS))
            .toArrow()
        )
        contexts = np.zeros((N_SLOTS, VECTOR_DIM))
        contexts[sums["slot"].to_numpy()] = np.column_stack(
            [sums[axis].to_numpy() for axis in _AXIS_COLUMNS]
        )
        return cls.from_contexts(contexts)

    @classmethod
    def from_contexts(cls, contexts: np.ndarray) -> WordVectors:
        """Build word vectors from summed context vectors."""
        mean_direction = _l2_normalize(contexts.sum(axis=0, keepdims=True))
        axes, signs = _build_index_vectors()
        index_vectors = np.zeros((N_SLOTS, VECTOR_DIM))
        np.add.at(index_vectors, (np.arange(N_SLOTS), axes), signs)
        return cls(
            _l2_normalize(
                _l2_normalize(index_vectors)
                + _l2_normalize(contexts - contexts @ mean_direction.T * mean_direction)
            ).astype(np.float32)
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool the word vectors of each text and append similarity features.

        The mean vector is followed by the mean cosine similarity of all word pairs, adjacent words and
        words two apart, then the standard error of the mean. A text with no words yields all zeros.
        """
        slots, offsets = hash_words_to_slots(texts)
        vector_sums = np.zeros((len(texts), VECTOR_DIM))
        lag_similarity_sums = np.zeros((len(texts), CONTEXT_RADIUS))
        lags = np.arange(1, CONTEXT_RADIUS + 1)
        n_words = np.diff(offsets)[:, None]
        for text_idx, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
            for start in range(text_start, text_end, _WORDS_PER_BATCH):
                vectors = self.table[
                    slots[
                        start : min(start + _WORDS_PER_BATCH + CONTEXT_RADIUS, text_end)
                    ]
                ]
                vector_sums[text_idx] += np.einsum("wa->a", vectors[:_WORDS_PER_BATCH])
                for lag in lags:
                    shifted = vectors[lag : _WORDS_PER_BATCH + lag]
                    lag_similarity_sums[text_idx, lag - 1] += np.vdot(
                        vectors[: len(shifted)], shifted
                    )
        pair_similarity_sums = (vector_sums**2).sum(axis=1, keepdims=True) - n_words
        totals = [
            (vector_sums, n_words),
            (pair_similarity_sums, n_words * (n_words - 1)),
            (lag_similarity_sums, n_words - lags),
            (n_words**0.5, n_words),
        ]
        return np.hstack(
            [total / np.maximum(count, 1) for total, count in totals], dtype=np.float32
        )


def hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of every word, and per-text word offsets ending with the total count."""
    data, offsets = flatten_bytes(texts)
    starts, ends = find_true_runs(~_IS_SPACE[data], offsets)

    # Hash only the first and last eight bytes, which covers nearly every word in full.
    last_idx = ends - 1
    sizes = ends - starts
    chunks = sliding_uint64_words(data)
    unused_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    word_hash = mix64(
        mix64(chunks[starts] << unused_bits)
        + (chunks[np.maximum(last_idx - 7, starts)] << unused_bits)
    )
    word_shape = (
        _FIRST_BYTE_CLASS[data[starts]] << 4
        | _LAST_BYTE_CLASS[data[last_idx]] << 2
        | np.minimum((sizes + 2) // 4, 3)
    )
    return (word_hash % np.uint64(N_SLOTS // _N_WORD_SHAPES)).astype(
        np.intp
    ) * _N_WORD_SHAPES + word_shape, np.searchsorted(starts, offsets)


@cache
def _build_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the axes and signs of the index vectors' nonzero entries, with one column per slot."""
    rng = np.random.default_rng(0)
    shape_codes = np.tile(
        rng.integers(2 * VECTOR_DIM, size=(_NONZEROS_PER_VECTOR, _N_WORD_SHAPES)),
        N_SLOTS // _N_WORD_SHAPES,
    )
    codes = np.vstack(
        [
            shape_codes,
            rng.integers(2 * VECTOR_DIM, size=(_NONZEROS_PER_VECTOR, N_SLOTS)),
        ]
    )
    return codes // 2, codes % 2 * 2 - 1


def _sum_contexts(batches: Batches) -> Iterator[Columns]:
    contexts = np.zeros((N_SLOTS + 1) * VECTOR_DIM, np.int64)
    all_axes, all_signs = (
        np.pad(entries, [(0, 0), (0, 1)]) for entries in _build_index_vectors()
    )
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        slots, offsets = hash_words_to_slots(batch["text"])
        # Insert padding slots so context windows do not cross text boundaries.
        slots = np.insert(slots, np.repeat(offsets[1:], CONTEXT_RADIUS), N_SLOTS)
        row_offsets = slots * VECTOR_DIM
        for axes, signs in zip(all_axes, all_signs, strict=True):
            axes, signs = axes[slots], signs[slots]
            for lag in range(1, CONTEXT_RADIUS + 1):
                np.add.at(contexts, row_offsets[lag:] + axes[:-lag], signs[:-lag])
                np.add.at(contexts, row_offsets[:-lag] + axes[lag:], signs[lag:])
    contexts = contexts.reshape(-1, VECTOR_DIM)[:N_SLOTS]
    nonzero_slots = np.flatnonzero(contexts.any(axis=1))
    yield {
        "slot": nonzero_slots,
        **{
            axis: column[nonzero_slots]
            for axis, column in zip(_AXIS_COLUMNS, contexts.T, strict=True)
        },
    }


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
