"""Deduplicate and normalize the raw enrollment feed to one row per contract."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from loadcast.functions.months import to_month_index
from loadcast.functions.terms import is_open_ended, is_pending, rolled_end, term_months
from loadcast.functions.values import MatchKey, as_column, remove_apostrophes
from loadcast.rules import DEFAULT_RUN_TIME, NO_TOWN
from loadcast.sources.tables import ENROLLMENTS, UTILITIES
from loadcast.sources.warehouse import Warehouse

# Deduplication keeps the latest row per contract. The remaining columns break ties, so the
# result never depends on input order.
PRECEDENCE = (
    "date_provisioned",
    "ldc",
    "account",
    "campaign",
    "offer",
    "muni_agg",
    "startdate",
    "enddate",
    "dropdate",
)


def row_precedence_struct() -> Column:
    """Pack an enrollment into a struct whose maximum is the row to keep when deduplicating.

    Unlike window ranking, ``max`` is partially aggregated before the shuffle, so a contract
    with many rows doesn't cause skew.
    """
    return struct(*PRECEDENCE)


def with_utility(
    enrollments: DataFrame, utilities: DataFrame, key: MatchKey = as_column
) -> DataFrame:
    """Add the utility's ``state`` and ``load_zone``, dropping rows with no contract ID or an unknown utility."""
    utility_lookup = utilities.select(col("ldc").alias("utility"), "state", "load_zone")
    return (
        enrollments.where(isnotnull("acct_prod_id"))
        .join(utility_lookup, key("ldc") == col("utility"))
        .drop("utility")
    )


def get_latest_pending(enrollments: DataFrame, utilities: DataFrame) -> DataFrame:
    """Return the latest pending enrollment for each contract, without normalizing it."""
    pending = with_utility(enrollments, utilities).where(is_pending())
    return (
        pending.groupBy("acct_prod_id")
        .agg(F.max(row_precedence_struct()).alias("row"))
        .select("acct_prod_id", "row.*")
    )


def normalize(enrollments: DataFrame, current_month: Column) -> DataFrame:
    """Normalize raw enrollments to the contract table's format, adding ``auto_renew`` and ``term``."""
    end_date = rolled_end(current_month)
    return enrollments.withColumns(
        {
            "account": remove_apostrophes("account"),
            "offer": coalesce("offer", lit("")),
            "muni_agg": coalesce("muni_agg", lit(NO_TOWN)),
            "enddate": end_date,
            "auto_renew": is_open_ended().cast("int"),
            "term": term_months(end_date),
        }
    )


def normalize_enrollments(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Normalize all enrollments as ingest would: clean strings, roll open-ended end dates and derive the term."""
    return normalize(
        Warehouse(spark, folder).read(ENROLLMENTS), lit(to_month_index(run_time))
    )


def prepare_enrollments(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the merge input: one normalized pending enrollment per contract with a known utility."""
    warehouse = Warehouse(spark, folder)
    prepared = normalize(
        get_latest_pending(warehouse.read(ENROLLMENTS), warehouse.read(UTILITIES)),
        lit(to_month_index(run_time)),
    )
    return prepared.select(
        *(name for name in ENROLLMENTS.columns if name != "complete"),
        "auto_renew",
        "term"
    )
