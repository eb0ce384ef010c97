"""Usage imputation for months missing from a contract's profile."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    try_divide,
)

from loadcast.functions.months import MONTHS_OF_YEAR
from loadcast.operators.joins import lookup_join
from loadcast.sources.release import publish_table
from loadcast.sources.scratch import materialize, scratch_scope
from loadcast.sources.tables import CONTRACTS, USAGE_PROFILE, Table
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.profiles import (
    month_mask,
    get_valid_readings,
    join_readings_to_contracts,
)

ESTIMATED_PROFILE = Table(
    "estimated_profile",
    "row_id bigint, mo int, kwh double, basis string, n_readings bigint",
    key=("row_id", "mo"),
)

# Grouping keys for each peer group, in fallback order from most to least specific.
PEER_GROUPS = {
    "rate": ("ldc", "rate_code", "mo"),
    "utility": ("ldc", "mo"),
    "book": ("mo",),
}


def missing_months(contracts: DataFrame, usage_profile: DataFrame) -> DataFrame:
    """Return ``row_id``, ``ldc``, ``rate_code`` and ``mo`` for each contract and month with no profile row."""
    coverage = usage_profile.groupBy("row_id").agg(month_mask().alias("months"))
    return (
        contracts.select("row_id", "ldc", "rate_code")
        .join(coverage, "row_id", "left")
        .fillna({"months": 0})
        .where(bit_count("months") < len(MONTHS_OF_YEAR))
        .withColumn("mo", explode(lit(list(MONTHS_OF_YEAR))))
        .where(bit_get("months", col("mo") - 1) == 0)
        .drop("months")
    )


def estimate_months(
    gaps: DataFrame,
    contracts: DataFrame,
    usage_profile: DataFrame,
    measures: Collection[str],
) -> DataFrame:
    """Impute ``measures`` for each gap using the means of the most specific peer group that has readings.

    ``basis`` names the peer group used. The estimate is null if no group has readings.
    """
    totals = materialize(
        join_readings_to_contracts(usage_profile, contracts, "ldc", "rate_code")
        .groupBy("ldc", "rate_code", "mo")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            *(count(name).alias(f"n_{name}") for name in measures),
        )
    )
    means = [
        try_divide(F.sum(name), F.sum(f"n_{name}")).alias(name) for name in measures
    ]
    for basis, group_keys in PEER_GROUPS.items():
        estimate = struct(
            *means, lit(basis).alias("basis"), F.sum("n_kwh").alias("n_readings")
        )
        gaps = lookup_join(
            gaps, totals.groupBy(*group_keys).agg(estimate.alias(basis)), group_keys
        )
    return gaps.select("row_id", "mo", coalesce(*PEER_GROUPS).alias("estimate")).select(
        "row_id", "mo", "estimate.*"
    )


def fill_missing_profiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Impute missing profile months, which the forecast would drop, and write them to ``estimated_profile``."""
    warehouse = Warehouse(spark, folder)
    contracts = warehouse.read(CONTRACTS)
    usage_profile = warehouse.read(USAGE_PROFILE)
    with scratch_scope():
        gaps = missing_months(contracts, get_valid_readings(usage_profile))
        estimates = estimate_months(gaps, contracts, usage_profile, ["kwh"]).fillna(
            {"basis": "none", "n_readings": 0}
        )
        return publish_table(
            warehouse, output, "estimate", ESTIMATED_PROFILE, estimates
        )
