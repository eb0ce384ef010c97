"""Look up the hedge version in effect when a contract was provisioned."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, lead, struct

from loadcast.functions.values import MatchKey, as_column
from loadcast.sources.tables import ENROLLMENTS, HEDGE_RATIOS, UTILITIES
from loadcast.sources.warehouse import Warehouse


def build_version_periods(
    hedge_ratios: DataFrame, key: MatchKey = as_column
) -> DataFrame:
    """Return each state's hedge versions, valid from ``version_date`` until ``superseded_on`` (exclusive).

    If versions share an effective date, the one with the lowest ``hrr_id`` is kept.
    """
    state_window = Window.partitionBy(key("state")).orderBy(
        "version_date", "state", desc("hrr_id")
    )
    return (
        hedge_ratios.where(isnotnull("version_date"))
        .select(
            "state",
            "version_date",
            "hrr_id",
            lead("version_date").over(state_window).alias("superseded_on"),
        )
        .where(~col("version_date").eqNullSafe(col("superseded_on")))
    )


def with_effective_version(
    enrollments: DataFrame, hedge_ratios: DataFrame, key: MatchKey = as_column
) -> DataFrame:
    """Add the hedge ``version`` for each enrollment's ``state`` as of ``date_provisioned``, or null if none applies.

    Validity periods don't overlap, so the range join never duplicates rows. ``version`` is a struct
    ordered by date and then state, so its maximum over a contract's rows is the contract's version.
    """
    periods = build_version_periods(hedge_ratios, key).select(
        key("state").alias("version_state"),
        col("version_date").cast("timestamp_ntz").alias("since"),
        col("superseded_on").cast("timestamp_ntz").alias("until"),
        struct("version_date", "state", "hrr_id").alias("version"),
    )
    provisioned_at = col("date_provisioned")
    join_conditions = [
        col("state") == col("version_state"),
        provisioned_at >= col("since"),
        isnull("until") | (provisioned_at < col("until")),
    ]
    return enrollments.join(periods, join_conditions, "left").drop(
        "version_state", "since", "until"
    )


def assign_hedge_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's latest hedge version in effect when any of its enrollments was provisioned."""
    warehouse = Warehouse(spark, folder)
    enrollments = (
        warehouse.read(ENROLLMENTS)
        .where(isnotnull("acct_prod_id"))
        .join(warehouse.read(UTILITIES).select("ldc", "state"), "ldc", "left")
    )
    return (
        with_effective_version(enrollments, warehouse.read(HEDGE_RATIOS))
        .groupBy("acct_prod_id")
        .agg(F.max("version").alias("version"))
        .select(
            "acct_prod_id", "version.state", "version.version_date", "version.hrr_id"
        )
    )
