"""Graph algorithms that traverse paths of any length in a logarithmic number of joins.

Each iteration is materialized to truncate lineage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from loadcast.operators.joins import skew_join, lookup_join
from loadcast.operators.merge import union_all
from loadcast.operators.sizes import materialize_unless_small
from loadcast.sources.scratch import free_scratch_except, frees_scratch, materialize

# Each jump doubles the path length, so this covers any depth that fits in an int.
_MAX_POINTER_JUMPS = 30


@frees_scratch
def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest of ``(node, parent)`` links.

    Uses pointer jumping: each iteration points every unresolved node at its ancestor's ancestor,
    doubling the distance covered. Resolved nodes are accumulated and unioned at the end.
    """
    paths = links.select(
        "node",
        col("parent").alias("root"),
        lit(1).alias("depth"),
        lit(False).alias("done"),
    )
    unresolved, resolved = paths, []
    for _ in range(_MAX_POINTER_JUMPS):
        ancestor_paths = union_all([unresolved, *resolved]).select(
            col("node").alias("root"), struct("root", "depth", "done").alias("onward")
        )
        paths = materialize(
            skew_join(unresolved, ancestor_paths, "root", "left").select(
                "node",
                coalesce("onward.root", "root").alias("root"),
                (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
                coalesce("onward.done", lit(True)).alias("done"),
            )
        )
        resolved.append(paths.where("done"))
        unresolved = paths.where(~col("done"))
        if unresolved.isEmpty():
            return materialize(union_all(resolved).select("node", "root", "depth"))
    raise ValueError("the links contain a cycle")


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``lowest`` node in its connected component, given ``(node, lower)`` edges.

    ``lower`` must be less than ``node``. The minimum node of a component has no output row. Implements
    the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014): the edge count never grows, and no adjacency list is ever collected in a single task.
    """
    while True:
        edges = materialize(_small_star(materialize_unless_small(_large_star(edges))))
        free_scratch_except(edges)
        if _is_star_forest(edges):
            return edges.withColumnRenamed("lower", "lowest")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = lookup_join(edges, min_neighbours, "lower")
    return joined.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    joined = skew_join(edges, _find_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("lowest").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("lower", "node")).alias("is_higher_end", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_higher_end").alias("has_lower"), count("*").alias("degree")
    )
    return degrees.where((col("has_lower") == 1) & (col("degree") > 1)).isEmpty()
