"""Exact top-k search by inner product, with block-at-a-time pruning.

Vectors are sorted by id and split into blocks. Each dimension maps to two terms, its positive and
negative direction, and each block stores the maximum of every term. The query-weighted sum of these
maxima is an upper bound on every score in the block. A query visits blocks in descending order of
that bound, scores them through their forward index, and stops when the bound falls below its k-th
score (Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning", 2024).

Queries and candidates both grow with the table, so neither is broadcast. Both are partitioned into
groups of bounded size, each pair of a query group and a candidate group is searched as one cell,
and the per-cell top-k results are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from loadcast.llm.arrays import as_matrix, run_bounds
from loadcast.llm.dealing import assign_hash_buckets
from loadcast.llm.tasks import Columns, map_groups, count_partitions
from loadcast.llm.vectors import is_finite_vector

SCALE = 64
BLOCK_ROWS = 32
CELL_ROWS = 16_384

_QUERY_BATCH_SIZE = 256
_LONG = np.iinfo(np.int64)
_NO_SCORE = _LONG.min


class BlockIndex:
    """Forward index and per-block term maxima for integer-valued vectors, in blocks of consecutive ids."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_rows: int = BLOCK_ROWS
    ):
        order = np.argsort(ids, kind="stable")
        positions = np.arange(
            count_partitions(len(ids), block_rows) * block_rows
        ).reshape(-1, block_rows)
        rows = order[np.minimum(positions, len(ids) - 1)]
        self.ids = ids[rows]
        self.is_filler = positions >= len(ids)
        self.forward = vectors[rows]
        self.term_maxima = np.hstack(
            [self.forward.max(axis=1), -self.forward.min(axis=1)]
        )
        self.blocks_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Columns:
        """Return the top ``k`` rows for each query, excluding its own id. Ties go to the smaller id.

        Queries advance in lockstep, doubling the number of blocks per iteration, so that one matrix
        product scores a block for all queries that visit it in that iteration.
        """
        bounds = _to_int64_scores(
            np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
            @ self.term_maxima.T
        )
        block_order = np.argsort(-bounds, axis=1)
        kth_scores = np.full(len(queries), _NO_SCORE + 1)
        top_k = np.zeros((3, 0), np.int64)
        n_visited = 0
        step = count_partitions(k, self.ids.shape[1])
        while n_visited < len(self.ids):
            blocks = block_order[:, n_visited : n_visited + step]
            query_idx, block_pos = np.nonzero(
                np.take_along_axis(bounds, blocks, axis=1) >= kth_scores[:, None]
            )
            if len(query_idx) == 0:
                break
            hits = self._score(
                query_idx, blocks[query_idx, block_pos], query_ids, queries, kth_scores
            )
            top_k, rank = _top_k_per_query(np.hstack([top_k, *hits]), k)
            kth_scores[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
            n_visited, step = n_visited + step, 2 * step
        return {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}

    def _score(
        self,
        query_idx: np.ndarray,
        block_idx: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        kth_scores: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Score (query, block) pairs, yielding (query index, id, score) arrays of hits at or above the k-th score."""
        self.blocks_scored += len(block_idx)
        by_block = np.argsort(block_idx)
        for pair_idx in np.split(by_block, run_bounds(block_idx[by_block])[1:-1]):
            block = block_idx[pair_idx[0]]
            block_queries = query_idx[pair_idx]
            scores = _to_int64_scores(queries[block_queries] @ self.forward[block].T)
            query_pos, row = np.nonzero(scores >= kth_scores[block_queries, None])
            hits = np.array(
                [block_queries[query_pos], self.ids[block, row], scores[query_pos, row]]
            )
            yield hits[:, (query_ids[hits[0]] != hits[1]) & ~self.is_filler[block, row]]


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantized to
    ``floor(scale * x)``, and the score is the exact inner product, clamped to the range of a long.
    Ties go to the smaller id, and a query never matches its own id.

    Rows with a missing id or vector, or with a null or non-finite component, are dropped. Shorter
    vectors are zero-padded. Duplicate candidates get consecutive ranks, while queries are
    deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    n_query_groups = count_partitions(queries.count(), cell_rows)

    # Bucket by id range so that blocks contain neighbouring ids.
    id_range_hash = xxhash64(floor(col("vec_id") / block_rows))
    candidates, n_candidate_groups = assign_hash_buckets(
        _filter_valid_vectors(candidates), id_range_hash, cell_rows, "column"
    )
    candidate_df = candidates.withColumn("is_query", lit(False))
    query_df = queries.withColumns(
        {"is_query": lit(True), "row": pmod(xxhash64("vec_id"), lit(n_query_groups))}
    )
    candidate_df = candidate_df.withColumn("row", _explode_group_ids(n_query_groups))
    query_df = query_df.withColumn("column", _explode_group_ids(n_candidate_groups))
    cells_df = candidate_df.unionByName(query_df).select(
        (col("row") * n_candidate_groups + col("column")).alias("cell"),
        "is_query",
        "vec_id",
        "embedding",
    )
    schema = "query_id long, vec_id long, score long"
    cell_top_k_df = map_groups(
        cells_df, "cell", lambda cell: _search_cell(cell, k, scale, block_rows), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return cell_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return typed_df.where(isnotnull("vec_id") & is_finite_vector(col("embedding")))


def _explode_group_ids(n_groups: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_groups - 1)))


def _search_cell(
    cell: pa.Table, k: int, scale: int, block_rows: int
) -> Iterator[Columns]:
    if pc.all(cell["is_query"]).as_py():
        return
    ids = cell["vec_id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    vectors = _quantize(as_matrix(cell["embedding"], width=1), scale)
    index = BlockIndex(ids[~is_query], vectors[~is_query], block_rows)
    query_idx = np.flatnonzero(is_query)
    for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
        batch_idx = query_idx[start : start + _QUERY_BATCH_SIZE]
        yield index.search(ids[batch_idx], vectors[batch_idx], k)


def _quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Scale and floor the components, using the fastest dtype that keeps their inner products exact."""
    limit = np.finfo(np.float64).max / scale
    floored = np.floor(np.clip(vectors, -limit, limit) * scale)
    max_inner_product = int(np.abs(floored).max()) ** 2 * floored.shape[1]
    for dtype in (np.float32, np.float64):
        if max_inner_product < 2 ** (np.finfo(dtype).nmant + 1):
            return floored.astype(dtype)
    return np.frompyfunc(int, 1, 1)(floored)


def _to_int64_scores(products: np.ndarray) -> np.ndarray:
    return (
        np.clip(products, -_LONG.max, _LONG.max)
        if products.dtype == object
        else products
    ).astype(np.int64)


def _top_k_per_query(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` hits from a (query index, id, score) array, with their zero-based ranks."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    return hits[:, rank < k], rank[rank < k]
