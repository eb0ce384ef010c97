"""Cluster bucketed candidates into near-duplicate groups without materializing a table of pairs.

To handle skew, a large bucket is split into slices. Each pair of slices forms a tile of bounded
size that any task can compare. A task reduces the links it finds to one row per node, holding its
link count and lowest reachable node. A connected components pass then merges these partial results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    signum,
    xxhash64,
)

from loadcast.llm.arrays import run_bounds
from loadcast.llm.tasks import Batches, Columns, map_batches, stored
from loadcast.operators.graphs import connected_components
from loadcast.operators.joins import lookup_join

Pairs = tuple[np.ndarray, np.ndarray]

# Takes a table of bucket members and returns a function that finds the links between two row
# ranges, as row indices. The ranges are either identical or disjoint.
Matcher = Callable[[pa.Table], Callable[[slice, slice], Pairs]]

_BLOCK_ROWS = 1024
_MAX_BUFFERED_PAIRS = 1 << 19


@dataclass(frozen=True)
class BucketSplitConfig:
    """Settings for splitting buckets with more than ``crowded`` members.

    A bucket is first split into at most ``spread`` small slices. The slices then grow to
    ``largest`` members before more are added, since each extra slice replicates every member again.
    """

    largest: int
    crowded: int = 128
    spread: int = 6

    def slices(self, n_members: Column) -> Column:
        """Return the number of slices for a bucket of size ``n_members``."""
        return greatest(
            least(ceil(n_members / self.crowded), lit(self.spread)),
            ceil(n_members / self.largest),
        )


def link_within_buckets(
    members_df: DataFrame, matcher: Matcher, split_config: BucketSplitConfig
) -> DataFrame:
    """Compare the members of each bucket and return materialized rows of ``node``, ``lower`` and ``n_links``.

    Each member has a ``bucket``, its size ``n_members`` (may be null if it needs no splitting), a
    ``node`` representing ``copies`` rows, and any columns the matcher reads. A linked node may
    produce several rows, whose ``n_links`` must be summed. ``lower`` is a reachable node or the node itself.
    """

    def compare_tiles(batches: Batches) -> Iterator[Columns]:
        for tiles in _rebatch_by_tile(batches):
            match = matcher(tiles)
            buffered_pairs = []
            n_pairs = 0
            for left, right in _iter_block_pairs(tiles):
                buffered_pairs.append(match(left, right))
                n_pairs += len(buffered_pairs[-1][0])
                if n_pairs > _MAX_BUFFERED_PAIRS:
                    yield _summarize_links(tiles, buffered_pairs)
                    buffered_pairs, n_pairs = [], 0
            if n_pairs:
                yield _summarize_links(tiles, buffered_pairs)

    tiled_df = (
        _replicate_to_tiles(members_df, split_config)
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
    )
    return stored(
        map_batches(tiled_df, compare_tiles, "node long, lower long, n_links long")
    )


def with_component(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum reachable ``first_id``, to materialized ``node`` and ``first_id`` rows."""
    roots_df = connected_components(
        links_df.where(col("lower") < col("node")).select("node", "lower")
    )
    with_root_df = lookup_join(nodes_df, roots_df, "node")
    min_ids_df = (
        with_root_df.where(isnotnull("lowest"))
        .groupBy("lowest")
        .agg(F.min("first_id").alias("component_id"))
    )
    root_ids_df = lookup_join(
        min_ids_df, nodes_df.select(col("node").alias("lowest"), "first_id"), "lowest"
    )
    components_df = stored(
        root_ids_df.select(
            "lowest", least("component_id", "first_id").alias("component_id")
        )
    )
    labelled_df = lookup_join(
        with_root_df.withColumn("lowest", coalesce("lowest", "node")),
        components_df,
        "lowest",
    )
    return labelled_df.select(
        *nodes_df.columns, coalesce("component_id", "first_id").alias("component_id")
    )


def find_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes`` - 1 of a small in-memory graph with the lowest node in their component."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def _replicate_to_tiles(
    members_df: DataFrame, split_config: BucketSplitConfig
) -> DataFrame:
    """Replicate each member to its slice's tiles. ``side`` is 0 for a slice paired with itself, else -1 or 1."""
    n_slices = split_config.slices(coalesce("n_members", lit(1)))
    replicated_df = members_df.select(
        "*",
        pmod(xxhash64("node", "bucket"), n_slices).alias("own"),
        explode(sequence(lit(0).cast("long"), n_slices - 1)).alias("other"),
    )
    tile_columns = {
        "tile": shiftleft(least("own", "other"), 32) + greatest("own", "other"),
        "side": signum(col("own") - col("other")).cast("byte"),
    }
    return replicated_df.withColumns(tile_columns).drop("n_members", "own", "other")


def _tile_bounds(rows: pa.Table) -> np.ndarray:
    return np.union1d(
        run_bounds(rows["bucket"].to_numpy()), run_bounds(rows["tile"].to_numpy())
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no tile spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        last_tile_start = _tile_bounds(rows)[-2]
        pending = rows.slice(last_tile_start).to_batches()
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
    if pending:
        yield pa.Table.from_batches(pending)


def _iter_block_pairs(tiles: pa.Table) -> Iterator[tuple[slice, slice]]:
    """Split each tile into pairs of blocks small enough to compare in one matrix."""
    sides = tiles["side"].to_numpy()
    for start, end in pairwise(_tile_bounds(tiles).tolist()):
        if sides[start]:
            middle = start + int(np.searchsorted(sides[start:end], 0))
            yield from product(
                _split_into_blocks(start, middle), _split_into_blocks(middle, end)
            )
        elif end - start > 1:
            yield from combinations_with_replacement(_split_into_blocks(start, end), 2)


def _split_into_blocks(start: int, end: int) -> list[slice]:
    return [
        slice(offset, min(offset + _BLOCK_ROWS, end))
        for offset in range(start, end, _BLOCK_ROWS)
    ]


def _summarize_links(tiles: pa.Table, pairs: list[Pairs]) -> Columns:
    left, right = (np.concatenate(endpoints) for endpoints in zip(*pairs, strict=True))
    nodes, node_idx = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    copies = tiles["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, node_idx[left], copies[right])
    np.add.at(n_links, node_idx[right], copies[left])
    local_roots = nodes[
        find_connected_components(len(nodes), node_idx[left], node_idx[right])
    ]
    has_links = n_links > 0
    return {
        "node": nodes[has_links],
        "lower": local_roots[has_links],
        "n_links": n_links[has_links],
    }
