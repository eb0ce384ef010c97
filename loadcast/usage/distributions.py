"""Usage distribution statistics: seasonality, quantiles and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
)

from loadcast.operators.joins import lookup_join
from loadcast.operators.medians import compute_medians
from loadcast.sources.scratch import frees_scratch, materialize
from loadcast.sources.tables import CONTRACTS, USAGE_PROFILE
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.profiles import join_readings_to_contracts

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
PEER_GROUP = ("ldc", "rate_code", "mo")


def seasonal_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean monthly usage per meter by utility and load class, indexed to the class's average month."""
    warehouse = Warehouse(spark, folder)
    monthly = (
        join_readings_to_contracts(
            warehouse.read(USAGE_PROFILE),
            warehouse.read(CONTRACTS),
            "ldc",
            "load_profile",
        )
        .groupBy("ldc", "load_profile", "mo")
        .agg(
            count("*").alias("n_readings"),
            avg("kwh").alias("mean_kwh"),
            stddev_samp("kwh").alias("stddev_kwh"),
            try_divide(
                F.sum("on_kwh"), F.sum(when(isnotnull("on_kwh"), col("kwh")))
            ).alias("on_peak_share"),
        )
    )
    class_mean_kwh = avg("mean_kwh").over(Window.partitionBy("ldc", "load_profile"))
    index = try_divide("mean_kwh", class_mean_kwh).alias("seasonal_index")
    return monthly.select(
        "ldc",
        "load_profile",
        "mo",
        "n_readings",
        "mean_kwh",
        "stddev_kwh",
        index,
        "on_peak_share",
    )


def approx_usage_quantiles(
    spark: SparkSession, folder: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate per-meter usage percentiles by utility and month, within a relative error of ``rank_error``."""
    warehouse = Warehouse(spark, folder)
    percentiles = percentile_approx(
        "kwh", list(QUANTILES.values()), accuracy=round(1 / rank_error)
    )
    return (
        join_readings_to_contracts(
            warehouse.read(USAGE_PROFILE), warehouse.read(CONTRACTS), "ldc"
        )
        .groupBy("ldc", "mo")
        .agg(count("*").alias("n_readings"), percentiles.alias("kwh"))
        .select(
            "ldc",
            "mo",
            "n_readings",
            *(col("kwh")[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def compute_peer_statistics(readings: DataFrame) -> DataFrame:
    """Compute exact ``median_kwh`` and ``mad_kwh`` (median absolute deviation) per peer group of materialized readings."""
    medians = materialize(
        compute_medians(readings, PEER_GROUP, col("kwh"), "median_kwh")
    )
    with_median = lookup_join(readings, medians, PEER_GROUP, "inner", match_nulls=True)
    mads = compute_medians(
        with_median, PEER_GROUP, F.abs(col("kwh") - col("median_kwh")), "mad_kwh"
    )
    return lookup_join(mads, medians, PEER_GROUP, "inner", match_nulls=True)


@frees_scratch
def usage_outliers(
    spark: SparkSession, folder: str, threshold: float = 8.0
) -> DataFrame:
    """Find readings more than ``threshold`` MADs from the median for their utility, rate and month.

    Uses the median and median absolute deviation (MAD) because outliers would distort the mean and standard deviation.
    """
    warehouse = Warehouse(spark, folder)
    joined = join_readings_to_contracts(
        warehouse.read(USAGE_PROFILE), warehouse.read(CONTRACTS), "ldc", "rate_code"
    )
    readings = materialize(joined.select("row_id", *PEER_GROUP, "kwh"))
    peer_stats = materialize(
        compute_peer_statistics(readings).where(col("mad_kwh") > 0)
    )
    deviation = col("kwh") - col("median_kwh")
    return (
        lookup_join(readings, peer_stats, PEER_GROUP, "inner", match_nulls=True)
        .where(F.abs(deviation) > threshold * col("mad_kwh"))
        .select("row_id", "mo", "ldc", "rate_code", "kwh", "median_kwh", "mad_kwh")
        .withColumn("score", deviation / col("mad_kwh"))
    )
