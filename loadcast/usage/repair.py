"""A gap-filled usage profile covering every contract, so a refresh can run before utility reports arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from loadcast.operators.merge import union_all
from loadcast.operators.slices import (
    SALT_COLUMN,
    estimate_bucket_count,
    materialize_salted,
)
from loadcast.sources.tables import MEASURES, USAGE_PROFILE, Table
from loadcast.usage.gaps import estimate_months, missing_months
from loadcast.usage.proration import with_proration_shares

# ``basis`` names the peer group used for an imputed row and is null for observed rows.
REPAIRED_PROFILE = Table(
    "repaired_profile",
    f"{USAGE_PROFILE.schema}, estimated int, basis string, {SALT_COLUMN} int",
    bucketed_by=("row_id", SALT_COLUMN),
)


def repair_profile(
    usage_profile: DataFrame, contracts: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Fill each contract's missing months with peer group means and recompute proration for all rows.

    Each row is shuffled once, into one of ``buckets``. The contract joins for peer means and proration
    reuse that partitioning, as does the forecast if the result is stored with the same bucketing.
    """
    buckets = buckets or estimate_bucket_count(usage_profile, contracts)
    observed = materialize_salted(usage_profile, "row_id", buckets)
    estimates = estimate_months(
        missing_months(contracts, observed), contracts, observed, MEASURES.values()
    )
    valid_estimates = estimates.where(isnotnull("basis")).drop("n_readings")
    imputed = materialize_salted(valid_estimates, "row_id", buckets, has_hot_keys=False)
    dfs = (
        observed.withColumn("basis", lit(None).cast("string")),
        imputed.withColumns(dict.fromkeys(("s_pr", "e_pr"), lit(None).cast("double"))),
    )
    repaired = union_all(with_proration_shares(df, contracts) for df in dfs)
    return repaired.withColumn("estimated", isnotnull("basis").cast("int"))
