"""Split texts into short pieces so that identical byte windows fall into pieces with the same minimizer.

A window's minimizer (``anchor``) is the minimum hash of the n-grams it contains. Adjacent windows
usually share a minimizer, and each such run forms a piece (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004).
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loadcast.llm.arrays import (
    is_duplicated,
    number_rows,
    concat_ranges,
    run_bounds,
    mix64,
    sliding_uint64_words,
)

# Number of windows hashed at a time, chosen so that the arrays fit in the CPU cache.
_STRIDE = 1 << 14
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Pieces(NamedTuple):
    """Parallel arrays of each piece's text index, byte offset in the concatenated texts, window count and minimizer."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def where(self, selector: np.ndarray) -> "Pieces":
        """Select pieces by boolean mask or index array."""
        return Pieces(*(column[selector] for column in self))


@dataclass(frozen=True)
class MinimizerSplitter:
    """Splits texts using minimizers of ``gram``-byte n-grams over sliding windows of ``window`` bytes."""

    window: int
    gram: int

    @property
    def most_windows(self) -> int:
        """Maximum number of windows in a piece."""
        return self.window - self.gram + 1

    @property
    def width(self) -> int:
        """Maximum piece length in bytes, plus one for the terminator."""
        return self.window + self.most_windows

    def expected_pieces(self, n_windows: int) -> int:
        """Estimate the number of pieces produced from ``n_windows`` windows."""
        return 2 * n_windows // (self.most_windows + 1)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Pieces:
        """Split each text, independently of the others, into pieces that cover every window exactly once."""
        sizes = np.diff(offsets)
        starts, minimizers = self._runs(data, offsets[:-1][sizes >= self.window])
        text_idx = np.repeat(
            np.arange(len(sizes)), np.diff(np.searchsorted(starts, offsets))
        )
        ends = np.minimum(
            np.append(starts[1:], len(data))[: len(starts)],
            offsets[1:][text_idx] - self.window + 1,
        )

        # Periodic text gives long runs of one minimizer, so split them. Windows spanning two texts are dropped.
        n_pieces = -(-np.maximum(ends - starts, 0) // self.most_windows)
        run_idx = np.repeat(np.arange(len(starts)), n_pieces)
        piece_starts = (
            starts[run_idx]
            + concat_ranges(np.zeros_like(starts), n_pieces) * self.most_windows
        )
        return Pieces(
            text_idx[run_idx],
            piece_starts,
            np.minimum(ends[run_idx] - piece_starts, self.most_windows),
            mix64(minimizers)[run_idx],
        )

    def content(self, data: np.ndarray, pieces: Pieces) -> np.ndarray:
        """Return each piece's bytes as a row, terminated by a 1 and zero-padded so only identical pieces match."""
        rows = sliding_window_view(
            np.concatenate([data, np.zeros(self.width, np.uint8)]), self.width
        )[pieces.start]
        last_window = pieces.n_windows - 1
        rows[:, self.window :] *= np.tri(self.most_windows, k=-1, dtype=np.uint8)[
            last_window
        ]
        rows[np.arange(len(rows)), self.window + last_window] = 1
        return rows

    def window_hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the full window at each offset in ``starts``, which must be in ascending order."""
        hash_chunks = [np.zeros(0, np.uint64)]
        for start, end in pairwise(run_bounds(starts // _STRIDE)):
            offsets = starts[start:end]
            hash_chunks.append(
                _hash_windows(
                    data[offsets[0] : offsets[-1] + self.window], self.window
                )[offsets - offsets[0]]
            )
        return np.concatenate(hash_chunks)

    def first_copies(self, data: np.ndarray, pieces: Pieces) -> np.ndarray:
        """Map each piece to the index of the first identical piece in the same text."""
        keys = pieces.anchor + pieces.text.astype(np.uint64)
        candidate_idx = np.flatnonzero(is_duplicated(keys))
        candidates = pieces.where(candidate_idx)
        content_ids = number_rows(self.content(data, candidates))
        _, first_idx, group_ids = np.unique(
            candidates.text << 32 | content_ids, return_index=True, return_inverse=True
        )
        first_occurrences = np.arange(len(keys))
        first_occurrences[candidate_idx] = candidate_idx[first_idx[group_ids]]
        return first_occurrences

    def _runs(
        self, data: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's start offset and minimizer. A run begins where a text starts or the minimizer changes."""
        is_start = np.zeros(max(len(data) - self.window + 1, 0), bool)
        is_start[text_starts] = True
        run_minimizers = [np.zeros(0, np.uint64)]
        previous = None
        for offset in range(0, len(is_start), _STRIDE):
            minimizers = self._anchors(
                data[offset : offset + _STRIDE + self.window - 1]
            )
            changes = is_start[offset : offset + _STRIDE]
            changes[0] |= minimizers[0] != previous
            changes[1:] |= minimizers[1:] != minimizers[:-1]
            run_minimizers.append(minimizers[np.flatnonzero(changes)])
            previous = minimizers[-1]
        return np.flatnonzero(is_start), np.concatenate(run_minimizers)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        min_hashes = _hash_windows(data, self.gram)
        span = 1
        while step := min(span, self.most_windows - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes."""
    words = sliding_uint64_words(data)
    words = mix64(words << np.uint64(64 - 8 * length) if length < 8 else words)
    hashes = words[: len(data) - length + 1].copy()
    for offset in range(8, length, 8):
        hashes *= _HASH_MULTIPLIER
        hashes += words[min(offset, length - 8) :][: len(hashes)]
    return hashes
