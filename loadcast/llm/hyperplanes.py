"""Near-duplicate embedding detection using random-hyperplane LSH, exact cosine similarity and connected components.

Identical vectors are hashed once. Only ids are shuffled to find buckets with at least two vectors,
and only the members of those buckets are joined back to their vectors and compared.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from loadcast.llm.arrays import as_matrix, unflatten_lists
from loadcast.llm.linking import (
    Pairs,
    BucketSplitConfig,
    link_within_buckets,
    with_component,
)
from loadcast.llm.tasks import Batches, map_batches, stored
from loadcast.llm.vectors import is_finite_vector, max_abs_component
from loadcast.operators.joins import lookup_join
from loadcast.sources.scratch import frees_scratch

MIN_COSINE = 0.98
MISS_RATE = 1e-4

_SLICING = BucketSplitConfig(largest=4096)
_MAX_BUFFERED_PROJECTIONS = 1 << 21


@dataclass(frozen=True)
class HashTables:
    """``count`` LSH tables, each keyed by the signs of a vector's ``bits`` random projections."""

    count: int
    bits: int
    seed: int = 0

    @classmethod
    def sized(
        cls, n_vectors: int, min_cosine: float, miss_rate: float, seed: int = 0
    ) -> "HashTables":
        """Choose enough bits that unrelated vectors rarely collide, and enough tables to meet ``miss_rate``."""
        bits = n_vectors.bit_length() + 2
        p_collision = (1 - math.acos(min_cosine) / math.pi) ** bits
        return cls(
            (
                math.ceil(math.log(miss_rate) / math.log1p(-p_collision))
                if p_collision < 1
                else 1
            ),
            bits,
            seed,
        )

    def planes(self, n_dims: int) -> np.ndarray:
        """Return the hyperplane normals as columns. Their leading components do not depend on ``n_dims``."""
        return np.random.default_rng(self.seed).standard_normal(
            (n_dims, self.count * self.bits)
        )

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's signature in each hash table."""
        planes = self.planes(vectors.shape[1])
        blocks = np.array_split(
            vectors, len(vectors) * planes.shape[1] // _MAX_BUFFERED_PROJECTIONS + 1
        )
        sign_blocks = (
            (block @ planes > 0).reshape(-1, self.count, self.bits) for block in blocks
        )
        return np.concatenate(
            [signs @ (1 << np.arange(self.bits)) for signs in sign_blocks]
        )


@frees_scratch
def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Rows are linked if their labels match and their double-precision cosine similarity is at least
    ``min_cosine``. There are no false positives. A pair exactly at the threshold is missed with
    probability ``miss_rate``, and more similar pairs far less often. ``component_id`` is the
    minimum ``vec_id`` in the row's connected component.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or
    non-finite element. Shorter vectors are zero-padded. Duplicate rows link to each other, and a
    row with a null id can link but never supplies the ``component_id``. Other columns are ignored.
    """
    vector = col("embedding").cast("array<double>")
    can_link = (
        isnotnull("label") & is_finite_vector(vector) & (max_abs_component(vector) > 0)
    )
    digest = when(
        can_link, unhex(sha2(to_json(struct("label", vector.alias("vector"))), 256))
    )
    vectors_df = stored(
        embeddings.select(
            "vec_id", "label", vector.alias("vector"), digest.alias("digest")
        )
    )

    tables = HashTables.sized(vectors_df.count(), min_cosine, miss_rate, seed)
    nodes_df = stored(_compute_signatures(vectors_df.dropna(subset="digest"), tables))
    links_df = link_within_buckets(
        _find_candidate_buckets(nodes_df),
        lambda tiles: _make_cosine_matcher(tiles, min_cosine),
        _SLICING,
    )

    components_df = with_component(
        nodes_df.select("node", "first_id", "digest", "copies"), links_df
    )
    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats_df = lookup_join(components_df, degrees_df, "node").fillna(0, "n_links")
    valid_df = lookup_join(
        vectors_df.dropna(subset="digest"), node_stats_df, "digest"
    ).select(
        "vec_id", (col("n_links") + col("copies") - 1).alias("n_links"), "component_id"
    )
    invalid_df = vectors_df.where(isnull("digest")).select(
        "vec_id", lit(0), col("vec_id").alias("component_id")
    )
    return valid_df.union(invalid_df)


def _compute_signatures(vectors_df: DataFrame, tables: HashTables) -> DataFrame:
    """Deduplicate by label and vector, then add LSH ``signatures`` and a unique ``node`` id."""
    distinct_df = vectors_df.groupBy(
        "digest", col("label").cast("string").alias("label"), "vector"
    ).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))

    def add_signatures(batches: Batches):
        for batch in batches:
            keys = tables.signatures(_rescale_vectors(batch["vector"]))
            signatures = unflatten_lists(
                keys.ravel(), np.arange(len(keys) + 1) * tables.count
            )
            yield {
                **dict(zip(batch.column_names, batch.columns, strict=True)),
                "signatures": signatures,
            }

    signatures_df = map_batches(
        distinct_df,
        add_signatures,
        f"{distinct_df.schema.toNullable().toDDL()}, signatures array<long>",
    )
    return signatures_df.withColumn("node", monotonically_increasing_id())


def _find_candidate_buckets(nodes_df: DataFrame) -> DataFrame:
    entries_df = nodes_df.select(
        "node", "label", posexplode("signatures").alias("table", "signature")
    )
    entries_df = entries_df.select(
        xxhash64("label", "table", "signature").alias("bucket"), "table", "node"
    )
    collisions_df = stored(
        entries_df.groupBy("bucket")
        .agg(F.count("*").alias("n_members"))
        .where("n_members > 1")
    )
    return lookup_join(entries_df, collisions_df, "bucket", "inner").join(
        nodes_df.drop("digest", "first_id"), "node"
    )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two, preserving cosine similarity while avoiding overflow when squaring."""
    matrix = as_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _make_cosine_matcher(tiles: pa.Table, min_cosine: float):
    """Build an exact cosine matcher that reports each pair only in the first hash table where it collides."""
    vectors = _rescale_vectors(tiles["vector"])
    signatures = as_matrix(tiles["signatures"]).T.copy()
    norms = np.linalg.norm(vectors, axis=1)
    table_ids = tiles["table"].to_numpy()
    labels = tiles["label"].combine_chunks().dictionary_encode().indices.to_numpy()

    def match(left: slice, right: slice) -> Pairs:
        left_idx, right_idx = np.nonzero(
            vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
            >= min_cosine
        )
        left_idx = left_idx + left.start
        right_idx = right_idx + right.start
        mask = (left_idx < right_idx) & (labels[left_idx] == labels[right_idx])
        for prior_signatures in signatures[: table_ids[left.start]]:
            if not mask.any():
                break
            left_idx = left_idx[mask]
            right_idx = right_idx[mask]
            mask = prior_signatures[left_idx] != prior_signatures[right_idx]
        return left_idx[mask], right_idx[mask]

    return match
