"""Cluster contracts by their monthly usage distribution.

Uses k-means, initialized by grouping contracts by peak season. A k-means iteration never increases
the cost, so the result is at least as good as that baseline, and it is deterministic. Each
iteration is a single aggregation that returns one row per cluster.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    var_pop,
    when,
)

from loadcast.functions.months import MONTHS_OF_YEAR
from loadcast.sources.release import publish_table
from loadcast.sources.scratch import materialize
from loadcast.sources.tables import USAGE_PROFILE, Table
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.profiles import get_valid_readings

SHARE_COLUMNS = tuple(f"share_{month}" for month in MONTHS_OF_YEAR)
LOAD_SHAPE_CLUSTERS = Table(
    "load_shape_clusters",
    "cluster_no int, n_contracts bigint, "
    + ", ".join(f"{share} double" for share in SHARE_COLUMNS),
    key=("cluster_no",),
)

N_CLUSTERS = 4
MAX_STEPS = 1000
MIN_IMPROVEMENT = 0.001

# Tolerance for floating-point error between identical shapes and their mean.
_SAME_SHAPE_DISTANCE = 1e-26

Centroids = Mapping[int, Sequence[float]]


def compute_load_shapes(usage_profile: DataFrame) -> DataFrame:
    """Return monthly usage shares for each ``row_id`` with positive annual usage and 12 non-negative monthly totals."""
    monthly_usage = (
        get_valid_readings(usage_profile)
        .where(isnotnull("row_id"))
        .groupBy("row_id")
        .agg(
            *(
                F.sum(when(col("mo") == month, col("kwh"))).alias(f"share_{month}")
                for month in MONTHS_OF_YEAR
            )
        )
    )
    return (
        monthly_usage.withColumn("annual_kwh", sum(map(col, SHARE_COLUMNS)))
        .where((col("annual_kwh") > 0) & (least(*SHARE_COLUMNS) >= 0))
        .withColumns({share: col(share) / col("annual_kwh") for share in SHARE_COLUMNS})
    )


def fit_clusters(shapes: DataFrame) -> Column:
    """Fit k-means to ``shapes`` and return an expression that assigns each row its cluster number.

    Iterates until the relative cost improvement falls below ``MIN_IMPROVEMENT``. Raises
    ``RuntimeError`` if it does not converge within ``MAX_STEPS`` iterations.
    """
    assignment, cost = _peak_season(), float("inf")
    for _ in range(MAX_STEPS):
        clusters = describe_clusters(shapes, assignment).collect()
        if not clusters:
            return assignment
        previous_cost = cost
        cost = sum(cluster["cost"] for cluster in clusters)
        means = {
            cluster["cluster_no"]: [cluster[share] for share in SHARE_COLUMNS]
            for cluster in clusters
        }
        centroids = _reseed_empty_clusters(shapes, means)
        if centroids == means and cost >= previous_cost * (1 - MIN_IMPROVEMENT):
            return assignment
        assignment = _nearest_centroid(centroids)["cluster_no"]
    raise RuntimeError(f"the clusters did not settle in {MAX_STEPS} steps")


def describe_clusters(shapes: DataFrame, assignment: Column) -> DataFrame:
    """Return each cluster's size, centroid and ``cost`` (sum of squared distances to the centroid)."""
    return shapes.groupBy(assignment.alias("cluster_no")).agg(
        count("*").alias("n_contracts"),
        *(avg(share).alias(share) for share in SHARE_COLUMNS),
        (count("*") * sum(map(var_pop, SHARE_COLUMNS))).alias("cost"),
    )


def cluster_load_shapes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign each contract to one of four seasonal clusters and compute its squared distance to the centroid.

    Centroids and cluster sizes are written to the ``load_shape_clusters`` table.
    """
    warehouse = Warehouse(spark, folder)
    shapes = materialize(compute_load_shapes(warehouse.read(USAGE_PROFILE)))
    assignment = fit_clusters(shapes)
    clusters = publish_table(
        warehouse,
        output,
        "cluster",
        LOAD_SHAPE_CLUSTERS,
        describe_clusters(shapes, assignment),
    )
    mean_columns = {share: f"mean_{share}" for share in SHARE_COLUMNS}
    return (
        shapes.withColumn("cluster_no", assignment)
        .join(broadcast(clusters.withColumnsRenamed(mean_columns)), "cluster_no")
        .select(
            "row_id",
            "annual_kwh",
            "cluster_no",
            _squared_distance(mean_columns.values()).alias("sq_distance"),
        )
    )


def _peak_season() -> Column:
    """Return the season of the peak month, from 0 (December-February) to 3 (September-November)."""
    peak_month = array_position(array(*SHARE_COLUMNS), greatest(*SHARE_COLUMNS))
    return floor(peak_month % 12 / 3).cast("int")


def _reseed_empty_clusters(shapes: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster with the shape farthest from its nearest centroid, if a distinct shape remains."""
    reseeded = dict(centroids)
    for cluster_no in sorted(set(range(N_CLUSTERS)) - set(centroids)):
        distance, *shape = shapes.agg(
            F.max(struct(_nearest_centroid(reseeded)["distance"], *SHARE_COLUMNS))
        ).first()[0]
        if distance > _SAME_SHAPE_DISTANCE:
            reseeded[cluster_no] = shape
    return reseeded


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest centroid's ``distance`` and ``cluster_no``, breaking ties by lowest cluster number."""
    distances = {
        index: _squared_distance(f"{share!r}D" for share in centroid)
        for index, centroid in centroids.items()
    }
    candidates = [
        struct(dist.alias("distance"), lit(index).alias("cluster_no"))
        for index, dist in distances.items()
    ]
    return least(*candidates) if len(candidates) > 1 else candidates[0]


def _squared_distance(centroid: Iterable[str]) -> Column:
    """Return the squared Euclidean distance from a row's shares to a centroid given as SQL expressions."""
    return expr(
        " + ".join(
            f"pow({share} - {coord}, 2)"
            for share, coord in zip(SHARE_COLUMNS, centroid, strict=True)
        )
    )
