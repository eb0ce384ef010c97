"""A compacted copy of the usage profile, optimized for the forecast.

The profile is by far the largest table and rarely changes, yet every large refresh would shuffle
it for the join with contracts. Compaction does that shuffle once, summing across meters and
bucketing the rows by contract.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from loadcast.sources.release import Release
from loadcast.sources.tables import MEASURES, USAGE_PROFILE, Table
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.profiles import is_valid_month

COMPACT_PROFILE = Table(
    "compact_profile", USAGE_PROFILE.schema, key=("row_id", "mo", "s_pr", "e_pr")
)


def read_profile_for_sums(warehouse: Warehouse) -> DataFrame:
    """Read the compacted profile if it is up to date, otherwise fall back to the raw profile.

    Both give the same result for any sum of prorated measures.
    """
    source_fingerprint = warehouse.locate(COMPACT_PROFILE).derived_from
    is_current = source_fingerprint and source_fingerprint == warehouse.fingerprint(
        [USAGE_PROFILE]
    )
    return warehouse.read(COMPACT_PROFILE if is_current else USAGE_PROFILE)


def compact_usage_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the profile summed across meters and bucketed by contract, so forecasts avoid shuffling it.

    Jobs that read ``output`` use this copy automatically until the profile changes. The bucket
    count equals the session's number of shuffle partitions. Returns the written table.
    """
    warehouse = Warehouse(spark, folder)
    source_fingerprint = warehouse.fingerprint([USAGE_PROFILE])
    compacted = (
        warehouse.read(USAGE_PROFILE)
        .where(isnotnull("row_id") & is_valid_month())
        .groupBy(*COMPACT_PROFILE.key)
        .agg(*(F.sum(name).alias(name) for name in MEASURES.values()))
    )
    release = Release(warehouse, output, "compact")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    release.replace_bucketed(
        COMPACT_PROFILE, compacted, buckets, derived_from=source_fingerprint
    )
    return release.publish().read(COMPACT_PROFILE)
