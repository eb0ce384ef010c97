"""Near-duplicate detection using SimHash fingerprints, bucketed by the anchors of a covering code."""

import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from loadcast.llm.covering import BITS, SLICE_ROWS, Segment, choose_cheapest_covering
from loadcast.llm.linking import (
    Pairs,
    BucketSplitConfig,
    link_within_buckets,
    with_component,
)
from loadcast.llm.tasks import Batches, map_batches, stored, to_utf8_bytes
from loadcast.operators.joins import lookup_join
from loadcast.operators.merge import union_all
from loadcast.sources.scratch import frees_scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_WHITESPACE = re.compile(rb"\s|\Z")
_CHUNK_BYTES = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of a text: the bits set in over half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and the :func:`fingerprint` of its full ``text``."""

    def fingerprint_batches(batches: Batches):
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield {"doc_id": batch["doc_id"], "fingerprint": fingerprints}

    return map_batches(
        documents.select("doc_id", to_utf8_bytes("text")),
        fingerprint_batches,
        "doc_id long, fingerprint long",
    )


@frees_scratch
def group_fingerprints(
    rows: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: Sequence[Segment] | None = None,
) -> DataFrame:
    """Label each ``doc_id`` and ``fingerprint`` with ``component_id``, its connected component's minimum ``doc_id``.

    Fingerprints are linked when their Hamming distance is at most ``max_distance``, with no false
    negatives. Identical fingerprints are deduplicated before comparison. ``segments`` overrides the
    covering code, which is otherwise chosen based on the table size.
    """
    rows = stored(rows.select("doc_id", col("fingerprint").alias("node")))
    nodes = stored(
        rows.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    n_nodes = nodes.count()
    segments = segments or choose_cheapest_covering(max_distance, n_nodes)
    members = union_all([_replicate_to_anchors(nodes, segment) for segment in segments])
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("n_members"))
    expected_size = max(segment.anchor_size(n_nodes) for segment in segments)
    split_config = BucketSplitConfig(
        SLICE_ROWS,
        crowded=min(BucketSplitConfig.crowded + round(2 * expected_size), SLICE_ROWS),
    )
    members = lookup_join(
        members,
        stored(bucket_sizes.where(col("n_members") > split_config.crowded)),
        "bucket",
    )
    edges = link_within_buckets(
        members, lambda tiles: _build_matcher(tiles, max_distance), split_config
    )
    labelled = lookup_join(rows, with_component(nodes, edges), "node")
    return labelled.select("doc_id", col("node").alias("fingerprint"), "component_id")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Compute the ``fingerprint`` and ``component_id`` for each row of ``doc_id`` and ``text``.

    Null, empty and blank texts get fingerprint 0, which is matched like any other. Duplicate rows
    are preserved. Rows with a null ID are linked but cannot label a component, so their
    ``component_id`` is null unless the component contains a non-null ID. Other columns are ignored.
    """
    return group_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance
    )


@frees_scratch
def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Retained rows are deduplicated by ID and text, so different texts that share a retained ID are
    all kept. Rows with a null ID are always kept.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    canonical_ids = stored(
        groups.where(col("doc_id") == col("component_id")).select("doc_id")
    )
    canonical_docs = documents.join(canonical_ids, "doc_id", "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy("doc_id")
    deduplicated = (
        canonical_docs.withColumn("place", row_number().over(dedup_window))
        .where("place = 1")
        .select("row.*")
    )
    return documents.where(isnull("doc_id")).unionByName(deduplicated)


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one chunk of text at a time to limit memory use on very large texts."""
    words, start, is_short = [], 0, True
    while start < len(text):
        end = _WHITESPACE.search(text, start + _CHUNK_BYTES).end()
        words += text[start:end].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
        start = end
    if words and is_short:
        yield iter([b" ".join(words)])


def _replicate_to_anchors(nodes: DataFrame, segment: Segment) -> DataFrame:
    bits = segment.bits(col("node"))
    replicated = nodes.select(
        "node",
        "copies",
        posexplode(segment.flips_to_anchors(bits)).alias("place", "flips"),
    )
    anchor_hash = xxhash64(lit(segment.shift), bits.bitwiseXOR(col("flips")))
    return replicated.select(
        anchor_hash.alias("bucket"),
        "node",
        "copies",
        (col("place") == 0).alias("at_home"),
    )


def _build_matcher(tiles: pa.Table, max_distance: int):
    """Build a matcher that compares fingerprints in their primary bucket (``at_home``) with all its members."""
    fingerprints = tiles["node"].to_numpy().view(np.uint64)
    is_primary = tiles["at_home"].to_numpy()

    def find_pairs(queries: slice, candidates: slice) -> Pairs:
        primary_rows = queries.start + np.flatnonzero(is_primary[queries])
        distances = np.bitwise_count(
            fingerprints[primary_rows, None] ^ fingerprints[candidates]
        )
        query_idx, candidate_idx = np.nonzero(
            (distances <= max_distance) & (distances > 0)
        )
        return primary_rows[query_idx], candidates.start + candidate_idx

    def match(left: slice, right: slice) -> Pairs:
        if left == right:
            return find_pairs(left, right)
        return tuple(np.hstack([find_pairs(left, right), find_pairs(right, left)]))

    return match
