"""Build runs of consecutive byte windows and map them back to positions in their documents.

A run identifies its document by ``doc_id`` and ``version``, which distinguishes different texts
that share an ID and is 0 otherwise. Its extent is given by ``start`` and ``n_windows``.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from loadcast.llm.arrays import concat_ranges, mix64
from loadcast.llm.minimizers import Pieces

Runs = Mapping[str, np.ndarray] | np.ndarray

RUN_FIELDS = (
    ("doc_id", "<i8"),
    ("version", "<i4"),
    ("start", "<i4"),
    ("n_windows", "<i2"),
)

# IDs are bucketed with a multiplicative hash that both Spark and NumPy can compute without overflow.
_PRIME, _SPREAD = 2**31 - 1, 1_327_217_885


def with_document_bucket(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Add the bucket column ``box``, equal to :func:`get_document_buckets` modulo ``n_buckets``."""
    id_hash = pmod("doc_id", lit(_PRIME)) * _SPREAD % _PRIME
    return texts.withColumn("box", id_hash % n_buckets)


def get_document_buckets(runs: Runs) -> np.ndarray:
    """Return the bucket keys that co-locate runs with their documents."""
    return runs["doc_id"] % _PRIME * _SPREAD % _PRIME


def rank_text_versions(texts: pa.Table) -> np.ndarray:
    """For each row in a bucket, return the zero-based dense rank of its text within its ``doc_id``."""
    id_ranks, text_ranks = (
        pc.rank(texts[name], tiebreaker="dense").to_numpy()
        for name in ("doc_id", "text")
    )
    unique_keys, key_idx = np.unique(id_ranks << 32 | text_ranks, return_inverse=True)
    return key_idx - np.searchsorted(unique_keys, id_ranks << 32)


def build_runs(texts: pa.RecordBatch, offsets: np.ndarray, pieces: Pieces) -> Runs:
    """Build one run per piece. Each row of ``texts`` begins at byte offset ``start`` of its document."""
    shifts = texts["start"].to_numpy() - offsets[:-1]
    return {
        "doc_id": texts["doc_id"].to_numpy()[pieces.text],
        "version": texts["version"].to_numpy()[pieces.text],
        "start": (pieces.start + shifts[pieces.text]).astype(np.int32),
        "n_windows": pieces.n_windows.astype(np.int16),
    }


def slice_runs(
    runs: Runs, run_idx: np.ndarray, start_offsets: np.ndarray, n_windows: np.ndarray
) -> Runs:
    """Slice ``n_windows`` windows from each run in ``run_idx``, beginning at ``start_offsets`` within the run."""
    doc_keys = {name: runs[name][run_idx] for name in ("doc_id", "version")}
    return {
        **doc_keys,
        "start": runs["start"][run_idx] + start_offsets,
        "n_windows": n_windows,
    }


def hash_pairs(doc_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash each (ID, value) pair deterministically, so results are stable across task retries."""
    return mix64(mix64(doc_ids) + values.astype(np.uint64))


def locate_runs(
    runs: Runs, texts: pa.Table, versions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Locate a bucket's runs in the concatenated ``texts``, returning sorted start offsets and their window counts.

    A run matches every row with the same ``doc_id`` and ``version`` that is long enough to contain its start.
    """
    row_idx = np.flatnonzero(texts["doc_id"].is_valid().to_numpy())
    keys = hash_pairs(texts["doc_id"].drop_null().to_numpy(), versions[row_idx])
    row_idx = row_idx[np.argsort(keys)]
    keys = np.sort(keys)
    first_match = np.searchsorted(keys, hash_pairs(runs["doc_id"], runs["version"]))
    n_matches = (np.searchsorted(keys, keys, "right") - np.arange(len(keys)))[
        first_match
    ]
    text_idx = row_idx[concat_ranges(first_match, n_matches)]
    starts = offsets[text_idx] + np.repeat(runs["start"], n_matches)
    order = np.argsort(starts)
    order = order[(starts < offsets[text_idx + 1])[order]]
    return starts[order], np.repeat(runs["n_windows"], n_matches)[order]


def covered(
    starts: np.ndarray, n_windows: np.ndarray, window_size: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs into maximal byte spans within each text, returning text indices, starts and ends."""
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.maximum.accumulate(
        np.minimum(starts + n_windows + (window_size - 1), offsets[text_idx + 1])
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]


def build_span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the spans, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
