"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Each pass inserts one more symbol of every string, from the last column to the first. It reads the
previous pass's BWT and LCP values sequentially from two files and writes the next two. Only one
chunk of each and a few integers per string are held in memory (Cox, Garofalo, Rosone and
Sciortino, "Lightweight LCP construction for very large collections of strings", 2016).

A *row* is a position in the sorted list of suffixes. A *depth* is the LCP of a row and the previous
row plus one, which reserves 0 to mean that there is no previous row.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

from loadcast.llm.arrays import sizes_to_offsets

CHUNK_ROWS = 1 << 16

_ALPHABET = 256
_FILES = ("bwt", "lcp")


class _Insertions(NamedTuple):
    """One new suffix per string, sorted by ``rows``, with its own depth and that of the next row."""

    rows: np.ndarray
    strings: np.ndarray
    depths: np.ndarray
    depths_below: np.ndarray


class CollectionIndex:
    """Suffix index over equal-length strings, given as the rows of a byte matrix.

    The context manager builds the files in a new directory under the ``workspace`` URI and deletes it on exit.
    """

    def __init__(
        self, strings: np.ndarray, workspace: str, chunk_rows: int = CHUNK_ROWS
    ):
        self._strings = strings
        self._chunk_rows = chunk_rows
        self._count, self._length = strings.shape
        self._depth_type = np.min_scalar_type(self._length + 2)
        self._storage, parent = FileSystem.from_uri(workspace)
        self._folder = f"{parent}/index-{uuid4().hex}"
        self._inserted: list[tuple[np.ndarray, np.ndarray]] = []

    def __enter__(self) -> "CollectionIndex":
        self._storage.create_dir(self._folder)
        with ExitStack() as on_failure:
            on_failure.push(self)
            string_ids = np.arange(self._count)
            ones = np.ones(self._count, self._depth_type)
            insertions = _Insertions(
                string_ids, string_ids, ones * (string_ids > 0), ones
            )
            for length in range(self._length + 1):
                insertions = self._insert(length, insertions)
            on_failure.pop_all()
        return self

    def __exit__(self, *_) -> None:
        self._storage.delete_dir(self._folder)

    def chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (BWT, LCP) chunks in row order. The BWT symbol of a whole string is its own last byte."""
        total_rows = self._count * (self._length + 1)
        with ExitStack() as stack:
            read = self._reader(stack, self._length)
            for start in range(0, total_rows, self._chunk_rows):
                symbols, depths = read(min(self._chunk_rows, total_rows - start))
                yield symbols, np.maximum(depths, 1) - 1

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array entries at ``rows`` as (string ids, columns) by undoing the insertion passes."""
        string_ids = np.empty_like(rows)
        columns = np.empty_like(rows)
        unresolved = np.arange(len(rows))
        for column, (new_rows, new_string_ids) in enumerate(reversed(self._inserted)):
            n_preceding = np.searchsorted(new_rows, rows)
            is_new = new_rows.take(n_preceding, mode="clip") == rows
            string_ids[unresolved[is_new]], columns[unresolved[is_new]] = (
                new_string_ids[n_preceding[is_new]],
                column,
            )
            unresolved = unresolved[~is_new]
            rows = (rows - n_preceding)[~is_new]
        return string_ids, columns

    def repeats(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (string ids, columns, prefix ids) of the suffixes whose first ``length`` bytes are duplicated."""
        matches_previous = np.concatenate([lcp >= length for _, lcp in self.chunks()])
        rows = np.flatnonzero(matches_previous | np.append(matches_previous[1:], False))
        return *self.locate(rows), np.cumsum(~matches_previous[rows]) - 1

    def _insert(self, length: int, insertions: _Insertions) -> _Insertions:
        """Merge in the suffixes of the given length and return the insertions for those one byte longer."""
        total_rows = self._count * (length + 1)
        self._inserted.append(
            (
                insertions.rows.astype(np.min_scalar_type(-total_rows)),
                insertions.strings.astype(np.int32),
            )
        )
        new_symbols = self._strings[insertions.strings, self._length - length - 1]
        extension = _Extension(self._count, self._depth_type)
        with ExitStack() as stack:
            read = self._reader(stack, length - 1)
            outputs = [
                stack.enter_context(self._storage.open_output_stream(path))
                for path in self._paths(length)
            ]
            for start in range(0, total_rows, self._chunk_rows):
                end = min(start + self._chunk_rows, total_rows)
                prev_lo, lo, prev_hi, hi = np.searchsorted(
                    insertions.rows, [start - 1, start, end - 1, end]
                )
                offsets = insertions.rows[lo:hi] - start
                is_old = np.ones(end - start, bool)
                is_old[offsets] = False
                symbols, depths = np.empty(end - start, np.uint8), np.empty(
                    end - start, self._depth_type
                )
                symbols[is_old], depths[is_old] = read(end - start - len(offsets))
                depths[insertions.rows[prev_lo:prev_hi] + (1 - start)] = (
                    insertions.depths_below[prev_lo:prev_hi]
                )
                symbols[offsets], depths[offsets] = (
                    new_symbols[lo:hi],
                    insertions.depths[lo:hi],
                )
                for output, values in zip(outputs, (symbols, depths), strict=True):
                    output.write(values)
                extension.scan(symbols, depths, offsets, lo)
        for path in self._paths(length - 1):
            self._storage.delete_file(path)
        return extension.insertions(new_symbols, insertions.strings)

    def _paths(self, length: int) -> list[str]:
        return [f"{self._folder}/{length}.{name}" for name in _FILES if length >= 0]

    def _reader(self, stack: ExitStack, length: int):
        """Return a function that reads the next rows from a pass's files. There are no rows before the first pass."""
        if length < 0:
            return lambda n_rows: (0, 0)
        bwt_stream, lcp_stream = (
            stack.enter_context(self._storage.open_input_stream(path))
            for path in self._paths(length)
        )
        return lambda n_rows: (
            np.frombuffer(bwt_stream.read(n_rows), np.uint8),
            np.frombuffer(
                lcp_stream.read(n_rows * self._depth_type.itemsize), self._depth_type
            ),
        )


class _Extension:
    """Computes, in one pass over the rows, the row and depths of each new suffix with its BWT symbol prepended.

    The extended suffix takes the symbol's rank among equal symbols in the BWT (LF mapping). Its depth
    relative to each neighbour is one more than the minimum depth up to the nearest equal symbol on
    that side. Only the last occurrence of each symbol is carried over from earlier chunks for this.
    """

    def __init__(self, count: int, depth_type: np.dtype):
        self._nobody = count
        self._ranks = np.empty(count, np.int64)
        self._depths = np.empty(count, depth_type)
        self._depths_below = np.ones(count + 1, depth_type)
        self._seen = np.zeros(_ALPHABET, np.int64)
        self._last_symbols = np.arange(_ALPHABET, dtype=np.uint8)
        self._last_depths = np.zeros(_ALPHABET, depth_type)
        self._last_owners = np.full(_ALPHABET, self._nobody)

    def scan(
        self,
        symbols: np.ndarray,
        depths: np.ndarray,
        offsets: np.ndarray,
        first_id: int,
    ) -> None:
        """Process the next chunk, whose rows at ``offsets`` are the insertions numbered from ``first_id``."""
        symbols = np.concatenate([self._last_symbols, symbols])
        depths = np.concatenate([self._last_depths, depths, depths[:1]])
        tracked_rows = np.concatenate([np.arange(_ALPHABET), offsets + _ALPHABET])
        is_tracked = np.zeros(len(symbols), bool)
        insertion_ids = np.empty(len(symbols), np.int32)
        is_tracked[tracked_rows] = True
        insertion_ids[tracked_rows] = np.concatenate(
            [self._last_owners, np.arange(first_id, first_id + len(offsets))]
        )

        by_symbol = np.argsort(symbols, kind="stable")
        tracked_pos = np.flatnonzero(is_tracked.take(by_symbol, mode="clip"))
        rows = by_symbol[tracked_pos]
        tracked_symbols = symbols[rows]
        tracked_ids = insertion_ids[rows].astype(np.intp)
        is_new = rows >= _ALPHABET
        starts = tracked_pos[~is_new]
        ends = np.append(starts[1:], len(symbols))

        new_pos = tracked_pos[is_new]
        new_ids = tracked_ids[is_new]
        self._ranks[new_ids] = new_pos + (self._seen - starts - 1).take(
            tracked_symbols[is_new]
        )
        self._depths[new_ids] = (
            _range_min_depths(depths, by_symbol[new_pos - 1], rows[is_new]) + 1
        )
        has_next = tracked_pos + 1 < ends.take(tracked_symbols)
        next_rows = by_symbol[tracked_pos[has_next] + 1]
        self._depths_below[tracked_ids[has_next]] = (
            _range_min_depths(depths, rows[has_next], next_rows) + 1
        )

        last_rows = np.sort(by_symbol[ends - 1])
        self._seen += ends - starts - 1
        self._last_symbols = symbols[last_rows]
        self._last_depths = np.minimum.reduceat(
            depths[:-1], np.append(0, last_rows[:-1] + 1)
        )
        self._last_owners = np.where(
            is_tracked[last_rows], insertion_ids[last_rows], self._nobody
        )

    def insertions(self, symbols: np.ndarray, string_ids: np.ndarray) -> _Insertions:
        """Return the next pass's insertions. Call this after every chunk has been scanned."""
        order = np.argsort(symbols, kind="stable")
        rows = (
            len(string_ids) + sizes_to_offsets(self._seen).take(symbols) + self._ranks
        )
        return _Insertions(
            rows[order],
            string_ids[order],
            self._depths[order],
            self._depths_below[order],
        )


def _range_min_depths(
    depths: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the minimum depth in each range, excluding the start row and including the end row."""
    bounds = np.empty(2 * len(start_rows), np.intp)
    # Reverse the ascending ranges so that the gaps between them are empty and cost nothing to reduce.
    bounds[0::2], bounds[1::2] = start_rows[::-1] + 1, end_rows[::-1] + 1
    return np.minimum.reduceat(depths, bounds)[-2::-2]
