"""Find duplicate windows across pieces using suffix sorting."""

from collections.abc import Iterator

import numpy as np

from loadcast.llm.arrays import is_duplicated, concat_ranges, run_bounds
from loadcast.llm.column_bwt import CollectionIndex
from loadcast.llm.minimizers import MinimizerSplitter, Pieces


def find_duplicate_windows(
    records: np.ndarray, splitter: MinimizerSplitter, batch_size: int, scratch_dir: str
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find duplicate windows by indexing records of ``content``, ``n_windows`` and ``anchor`` in batches.

    Yields arrays of each duplicate's record index, offset in the record, and a group id shared by identical windows.
    """
    candidate_idx = np.flatnonzero(is_duplicated(records["anchor"].copy()))
    data = records["content"][candidate_idx].ravel()
    trimmed_pieces = _trim_unique_windows(
        data,
        records["n_windows"][candidate_idx],
        records["anchor"][candidate_idx],
        splitter,
    )
    for batch in _batch_pieces(trimmed_pieces, batch_size):
        max_length = batch.n_windows.max() + splitter.window - 1
        with CollectionIndex(
            splitter.content(data, batch)[:, :max_length], scratch_dir
        ) as index:
            piece_idx, offsets, group_ids = index.repeats(splitter.window)
        in_bounds = offsets < batch.n_windows[piece_idx]
        row_idx, offsets = np.divmod(
            (batch.start[piece_idx] + offsets)[in_bounds], splitter.width
        )
        yield candidate_idx[row_idx], offsets, group_ids[in_bounds]


def _trim_unique_windows(
    data: np.ndarray,
    n_windows: np.ndarray,
    minimizers: np.ndarray,
    splitter: MinimizerSplitter,
) -> Pieces:
    """Trim leading and trailing windows with unique hashes, since indexing cost is quadratic in piece length."""
    window_starts = concat_ranges(
        np.arange(len(minimizers)) * splitter.width, n_windows
    )
    candidate_starts = window_starts[
        is_duplicated(splitter.window_hashes(data, window_starts))
    ]
    bounds = run_bounds(candidate_starts // splitter.width)
    first = candidate_starts[bounds[:-1]]
    last = candidate_starts[bounds[1:] - 1]
    return Pieces(
        first // splitter.width,
        first,
        last - first + 1,
        minimizers[first // splitter.width],
    )


def _batch_pieces(pieces: Pieces, batch_size: int) -> Iterator[Pieces]:
    """Yield batches of about ``batch_size`` similar-length pieces, keeping those with the same minimizer together."""
    _, group_ids, counts = np.unique(
        pieces.anchor, return_inverse=True, return_counts=True
    )
    max_windows = np.zeros_like(counts)
    batch_ids = np.empty_like(counts)
    np.maximum.at(max_windows, group_ids, pieces.n_windows)
    length_order = np.argsort(max_windows)
    batch_ids[length_order] = np.cumsum(counts[length_order]) // batch_size
    return (
        pieces.where(batch_ids[group_ids] == batch_id)
        for batch_id in np.unique(batch_ids)
    )
