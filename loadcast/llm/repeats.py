"""Exact substring deduplication across documents, using suffix sorting.

Sorting column by column takes one round per byte of the longest string, and a corpus doesn't fit in
one index. Documents are therefore split into short pieces and partitioned to co-locate equal windows:

1. Shuffle only the pieces' anchors (minimizer hashes) to find candidate segments with a duplicate anchor.
2. Partition the candidates' pieces by anchor into buckets of bounded size. Each bucket deduplicates
   its pieces and sorts their suffixes to find the earliest document containing each window.
3. Salt hot anchors across several buckets. The earliest windows in each bucket go through another
   round, now anchored on all their bytes, until all equal windows have been compared.
4. Shuffle the duplicate windows back to their documents and remove the bytes they cover.

Hashes are only used for partitioning: window equality is always decided by comparing bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    xxhash64,
)

from loadcast.functions.values import sum_or_zero
from loadcast.llm.arrays import (
    is_duplicated,
    is_excess_duplicate,
    flatten_bytes,
    number_rows,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    unflatten_bytes,
    unflatten_lists,
    rebatch_by_text_size,
    find_true_runs,
)
from loadcast.llm.minimizers import MinimizerSplitter
from loadcast.llm.piece_index import find_duplicate_windows
from loadcast.llm.post import MAX_DIRECT_BUCKETS, SHUFFLE_BLOCK_SCHEMA, RecordShuffler
from loadcast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    count_partitions,
    stored,
)
from loadcast.llm.windows import (
    RUN_FIELDS,
    covered,
    get_document_buckets,
    hash_pairs,
    build_span_mask,
    slice_runs,
    locate_runs,
    build_runs,
    rank_text_versions,
    with_document_bucket,
)
from loadcast.operators.merge import union_all
from loadcast.sources.scratch import (
    free_scratch_except,
    frees_scratch,
    create_scratch_folder,
)

MIN_BYTES = 50

# Caps the hot anchors collected and sent to tasks. An unlisted anchor has at most 1 / MAX_HOT_ANCHORS of the pieces.
MAX_HOT_ANCHORS = 1 << 18

_PROBES_AT_LIMIT = 32
_ROW_BYTES = 64
_SLICE_BYTES = 1 << 21
_SEGMENT_SCHEMA = "doc_id long, version int, start int, n_windows int, text binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_ANCHOR_FIELD = ("anchor", "<u4")


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds at once. They do not affect the results."""

    text_bytes: int = 1 << 21
    anchors: int = 1 << 18
    pieces: int = 1 << 16
    documents_of_one_anchor: int = 1 << 13
    indexed_strings: int = 1 << 13
    direct_boxes: int = MAX_DIRECT_BUCKETS


@frees_scratch
def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    portions: TaskLimits | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, before any removal. Returns each row's ``doc_id``, the
    ``kept`` bytes, the ``removed`` spans as an array of ``start`` and ``end`` offsets into the
    original, and its other columns in the struct ``others``. A span may split a character unless
    ``whole_characters`` is set to expand it. The input is read several times and must have the
    same order each time, so pass a materialized table.

    Null texts and texts shorter than ``min_bytes`` are unchanged. Duplicates within one document, or
    between rows with the same id, are kept; rows sharing an id must fit in a single task. Rows
    with a null id are excluded from matching and pass through without being shuffled.
    """
    portions = portions or TaskLimits()
    half_window = min_bytes // 2
    cutter = MinimizerSplitter(
        min_bytes, gram=half_window - half_window % 8 or half_window or 1
    )
    other_columns = struct(
        *(documents[f"`{name}`"] for name in documents.columns if name != "text")
    )
    texts = documents.select(
        col("doc_id").cast("long"),
        col("text").cast("binary"),
        other_columns.alias("others"),
    )
    texts, null_id_rows = texts.where(isnotnull("doc_id")), texts.where(
        isnull("doc_id")
    )
    n_bytes = (
        texts.agg(F.sum(coalesce(length("text"), lit(0)) + _ROW_BYTES)).first()[0] or 0
    )
    doc_shuffler = RecordShuffler(
        RUN_FIELDS,
        count_partitions(n_bytes, portions.text_bytes),
        portions.direct_boxes,
    )
    texts = with_document_bucket(texts, doc_shuffler.n_boxes)
    non_null_texts = (
        texts.dropna(subset="text")
        .drop("others")
        .selectExpr("*", "0 AS version", "0 AS start")
    )

    candidates = stored(
        _find_candidate_windows(non_null_texts, n_bytes, cutter, portions, doc_shuffler)
    )
    segments = stored(
        map_cogroups(
            non_null_texts,
            candidates,
            "box",
            partial(_extract_candidate_segments, cutter, doc_shuffler),
            _SEGMENT_SCHEMA,
        )
    )
    free_scratch_except(segments)
    repeated = doc_shuffler.deliver(
        union_all(_find_repeated_windows(segments, cutter, portions, doc_shuffler))
    )

    schema = f"doc_id long, kept binary, removed {_SPANS_TYPE}, {texts.select('others').schema.toNullable().toDDL()}"
    deduplicated = map_cogroups(
        texts,
        repeated,
        "box",
        partial(_remove_duplicate_spans, cutter, doc_shuffler, whole_characters),
        schema,
    )
    return deduplicated.union(
        null_id_rows.select("doc_id", "text", array().cast(_SPANS_TYPE), "others")
    )


def _find_candidate_windows(
    texts: DataFrame,
    n_bytes: int,
    cutter: MinimizerSplitter,
    portions: TaskLimits,
    home: RecordShuffler,
) -> DataFrame:
    """Return the windows of all pieces that share an anchor with another piece, bucketed by document.

    A piece repeated within a document is shuffled once; :func:`_remove_duplicate_spans` applies the result
    to its copies. To limit skew, each batch or relay sends only two pieces per anchor to that anchor's
    bucket and spreads the rest across buckets.
    """
    n_pieces = cutter.expected_pieces(n_bytes)
    anchor_shuffler = RecordShuffler(
        (*RUN_FIELDS, ("surplus", "?"), _ANCHOR_FIELD),
        count_partitions(n_pieces, portions.anchors),
        portions.direct_boxes,
    )

    def partition_by_anchor(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            pieces = cutter.cut(data, offsets)
            pieces = pieces.where(
                cutter.first_copies(data, pieces) == np.arange(len(pieces.start))
            )
            runs = build_runs(batch, offsets, pieces)
            is_excess = is_excess_duplicate(pieces.anchor)
            partition_keys = np.where(
                is_excess, hash_pairs(runs["doc_id"], runs["start"]), pieces.anchor
            )
            yield anchor_shuffler.send(
                partition_keys,
                {**runs, "surplus": is_excess, "anchor": pieces.anchor >> 32},
            )

    def redistribute_excess(runs: np.ndarray) -> np.ndarray:
        is_excess = is_excess_duplicate(
            runs["onward"].astype(np.uint64) << 32 | runs["anchor"]
        )
        runs["surplus"] |= is_excess
        return np.where(
            is_excess, hash_pairs(runs["doc_id"], runs["start"]), runs["onward"]
        )

    def filter_candidates(parcels: pa.Table) -> Iterator[Columns]:
        runs = anchor_shuffler.open(parcels)
        candidates = runs.compress(
            runs["surplus"] | is_duplicated(runs["anchor"].copy())
        )
        yield home.send(get_document_buckets(candidates), candidates)

    shuffled = anchor_shuffler.deliver(
        map_batches(texts, partition_by_anchor, SHUFFLE_BLOCK_SCHEMA),
        redistribute_excess,
    )
    return home.deliver(
        map_groups(shuffled, "box", filter_candidates, SHUFFLE_BLOCK_SCHEMA)
    )


def _extract_candidate_segments(
    cutter: MinimizerSplitter, home: RecordShuffler, texts: pa.Table, suspects: pa.Table
) -> Iterator[Columns]:
    """Extract the segments covered by candidate windows. Rows with the same id share their candidates."""
    data, offsets = flatten_bytes(texts["text"])
    start, n_windows = locate_runs(
        home.open(suspects), texts, texts["version"].to_numpy(), offsets
    )
    text_idx, start, end = covered(start, n_windows, cutter.window, offsets)
    yield {
        "doc_id": texts["doc_id"].take(text_idx),
        "version": rank_text_versions(texts)[text_idx],
        "start": start - offsets[text_idx],
        "n_windows": end - start - cutter.window + 1,
        "text": unflatten_bytes(
            data[build_span_mask(start, end, len(data))], sizes_to_offsets(end - start)
        ),
    }


def _find_repeated_windows(
    segments: DataFrame,
    cutter: MinimizerSplitter,
    portions: TaskLimits,
    home: RecordShuffler,
) -> Iterator[DataFrame]:
    """Yield windows that also occur in an earlier document, one DataFrame per round until all are resolved."""
    workspace = create_scratch_folder(segments.sparkSession, "columns")
    while True:
        n_pieces, hot_anchors = _estimate_anchor_skew(
            segments, cutter, portions.documents_of_one_anchor
        )
        fields = (
            *RUN_FIELDS,
            ("spread", "?"),
            _ANCHOR_FIELD,
            ("content", "u1", cutter.width),
        )
        piece_shuffler = RecordShuffler(
            fields, count_partitions(n_pieces, portions.pieces), portions.direct_boxes
        )
        shuffled = piece_shuffler.deliver(
            map_batches(
                segments,
                partial(_partition_pieces, cutter, piece_shuffler, hot_anchors),
                SHUFFLE_BLOCK_SCHEMA,
            )
        )
        compare = partial(
            _compare_pieces,
            cutter,
            piece_shuffler,
            home,
            portions.indexed_strings,
            workspace.uri,
        )
        results = stored(
            map_groups(
                shuffled, "box", compare, f"{SHUFFLE_BLOCK_SCHEMA}, {_SEGMENT_SCHEMA}"
            )
        )
        yield results.select("box", "parcel").dropna()
        if hot_anchors.num_rows == 0:
            break
        segments = results.drop("box", "parcel").dropna()
        cutter = MinimizerSplitter(cutter.window, gram=cutter.window)
    workspace.discard()


def _estimate_anchor_skew(
    segments: DataFrame, cutter: MinimizerSplitter, skew_threshold: int
) -> tuple[int, pa.Table]:
    """Estimate the piece count and the number of salt buckets (``ways``) for each hot ``anchor``.

    The estimates only affect partitioning. Anchors are counted and salted by document, so a window stays
    unresolved in at most one document per salt bucket, and each round leaves fewer than the last.
    """
    sample_modulus = math.isqrt(max(1, skew_threshold // _PROBES_AT_LIMIT))

    def sample_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            pieces = cutter.cut(data, offsets)
            doc_ids = batch["doc_id"].to_numpy()[pieces.text]
            is_sampled = hash_pairs(doc_ids, ~pieces.anchor) % sample_modulus == 0
            yield {
                "anchor": pieces.anchor[is_sampled].view(np.int64),
                "doc_id": doc_ids[is_sampled],
            }

    samples = map_batches(
        segments.where(xxhash64("doc_id") % sample_modulus == 0),
        sample_anchors,
        "anchor long, doc_id long",
    )
    salt_counts = (
        samples.distinct()
        .groupBy("anchor")
        .agg(
            ceil(count("*") * sample_modulus**2 / max(skew_threshold, 2)).alias("ways")
        )
    )
    hot_anchors = (
        salt_counts.where("ways > 1").orderBy(desc("ways")).limit(MAX_HOT_ANCHORS)
    )
    n_segments, n_windows = segments.agg(count("*"), sum_or_zero("n_windows")).first()
    return max(n_segments, cutter.expected_pieces(n_windows)), hot_anchors.toArrow()


def _partition_pieces(
    cutter: MinimizerSplitter, post: RecordShuffler, spread: pa.Table, batches: Batches
) -> Iterator[Columns]:
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        pieces = cutter.cut(data, offsets)
        runs = build_runs(batch, offsets, pieces)
        hot_anchor_idx = pc.index_in(pieces.anchor.view(np.int64), spread["anchor"])
        n_salts = (
            spread["ways"]
            .take(hot_anchor_idx)
            .fill_null(1)
            .to_numpy()
            .astype(np.uint64)
        )
        piece_columns = {
            "spread": n_salts > 1,
            "anchor": pieces.anchor >> 32,
            "content": cutter.content(data, pieces),
        }
        yield post.send(
            pieces.anchor + hash_pairs(runs["doc_id"], pieces.anchor) % n_salts,
            {**runs, **piece_columns},
        )


def _compare_pieces(
    cutter: MinimizerSplitter,
    post: RecordShuffler,
    home: RecordShuffler,
    indexed_strings: int,
    workspace: str,
    parcels: pa.Table,
) -> Iterator[Columns]:
    """Find a bucket's duplicate windows and route them back to their documents.

    Unresolved windows, which may have duplicates in other buckets, are emitted as segments for the next round.
    """
    pieces = post.open(parcels)
    content_ids = number_rows(pieces["content"])
    representatives = np.empty(content_ids.max() + 1, np.intp)
    min_doc_ids = np.full(content_ids.max() + 1, np.iinfo(np.int64).max)
    representatives[content_ids] = np.arange(len(pieces))
    np.minimum.at(min_doc_ids, content_ids, pieces["doc_id"].copy())

    window_min_doc_ids = np.repeat(min_doc_ids[:, None], cutter.most_windows, axis=1)
    for content_idx, window_idx, group_ids in find_duplicate_windows(
        pieces.take(representatives), cutter, indexed_strings, workspace
    ):
        bounds = run_bounds(group_ids)
        window_min_doc_ids[content_idx, window_idx] = np.repeat(
            np.minimum.reduceat(min_doc_ids[content_idx], bounds[:-1]), np.diff(bounds)
        )

    is_window = np.tri(cutter.most_windows, dtype=bool)[pieces["n_windows"] - 1]
    is_duplicate = window_min_doc_ids[content_ids] < pieces["doc_id"][:, None]
    piece_idx, edges = np.nonzero(
        np.diff(is_window & is_duplicate, prepend=False, append=False)
    )
    repeated = slice_runs(pieces, piece_idx[::2], edges[::2], edges[1::2] - edges[::2])
    yield home.send(get_document_buckets(repeated), repeated)

    piece_idx, window_idx = np.nonzero(
        is_window & ~is_duplicate & pieces["spread"][:, None]
    )
    windows = sliding_window_view(pieces["content"], cutter.window, axis=1)[
        piece_idx, window_idx
    ]
    text = unflatten_bytes(
        windows.ravel(), np.arange(len(piece_idx) + 1) * cutter.window
    )
    yield {
        **slice_runs(pieces, piece_idx, window_idx, np.ones_like(window_idx)),
        "text": text,
    }


def _remove_duplicate_spans(
    cutter: MinimizerSplitter,
    home: RecordShuffler,
    whole_characters: bool,
    texts: pa.Table,
    repeated: pa.Table,
) -> Iterator[Columns]:
    data, offsets = flatten_bytes(texts["text"].fill_null(b""))
    start, n_windows = locate_runs(
        home.open(repeated), texts, rank_text_versions(texts), offsets
    )
    is_duplicate = build_span_mask(start, start + n_windows, len(data))
    affected_rows = np.flatnonzero(np.diff(np.searchsorted(start, offsets)))
    copies, originals = _find_intra_document_duplicates(
        cutter, texts["text"].take(affected_rows), offsets[affected_rows]
    )
    is_duplicate[copies] = is_duplicate[originals]

    start, end = find_true_runs(is_duplicate, offsets)
    text_idx, start, end = covered(start, end - start, cutter.window, offsets)
    if whole_characters:
        start, end = _expand_to_char_boundaries(
            data, start, end, offsets[text_idx], offsets[text_idx + 1]
        )
        text_idx, start, end = covered(start, end - start, 1, offsets)
    spans = pa.StructArray.from_arrays(
        [start - offsets[text_idx], end - offsets[text_idx]], ["start", "end"]
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    kept_bytes = unflatten_bytes(
        data[~build_span_mask(start, end, len(data))],
        offsets - sizes_to_offsets(end - start)[span_offsets],
    )
    yield {
        "doc_id": texts["doc_id"],
        "kept": pc.if_else(texts["text"].is_valid().combine_chunks(), kept_bytes, None),
        "removed": unflatten_lists(spans, span_offsets),
        "others": texts["others"],
    }


def _find_intra_document_duplicates(
    cutter: MinimizerSplitter, texts: pa.ChunkedArray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return window offsets for pieces the shuffle skipped as intra-document duplicates, and for their originals."""
    data, offsets = flatten_bytes(texts)
    pieces = cutter.cut(data, offsets)
    starts = pieces.start + (text_starts - offsets[:-1])[pieces.text]
    original_starts = starts[cutter.first_copies(data, pieces)]
    sizes = pieces.n_windows * (original_starts != starts)
    return concat_ranges(starts, sizes), concat_ranges(original_starts, sizes)


def _expand_to_char_boundaries(
    data: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    min_start: np.ndarray,
    max_end: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries. A character has at most three continuation bytes."""
    for _ in range(3):
        start = start - ((start > min_start) & (data[start] >> 6 == 0b10))
        end = end + ((end < max_end) & (data.take(end, mode="clip") >> 6 == 0b10))
    return start, end
