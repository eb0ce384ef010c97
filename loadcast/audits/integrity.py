"""Table consistency and referential integrity audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from loadcast.functions.months import MONTHS_OF_YEAR
from loadcast.functions.terms import is_active
from loadcast.functions.values import (
    first_matching_name,
    concat_matching_names,
    sum_or_zero,
    remove_apostrophes,
)
from loadcast.operators.joins import lookup_join
from loadcast.operators.merge import union_all
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.tables import (
    ACCOUNTS,
    CAMPAIGNS,
    CONTRACTS,
    ENROLLMENTS,
    FORECAST,
    HEDGE_RATIOS,
    OFFERS,
    USAGE_PROFILE,
    UTILITIES,
)
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.profiles import is_valid_month, month_mask

# (referencing table, foreign key column, referenced table)
FOREIGN_KEYS = (
    (ENROLLMENTS, "ldc", UTILITIES),
    (CONTRACTS, "ldc", UTILITIES),
    (OFFERS, "ldc", UTILITIES),
    (ACCOUNTS, "ldc_id", UTILITIES),
    (CONTRACTS, "campaign_id", CAMPAIGNS),
    (CONTRACTS, "hrr_id", HEDGE_RATIOS),
    (CONTRACTS, "row_id", USAGE_PROFILE),
    (USAGE_PROFILE, "row_id", CONTRACTS),
    (CAMPAIGNS, "offercode", OFFERS),
    (FORECAST, "offercode", OFFERS),
)

BALANCE_TOLERANCE_KWH = 0.5


def count_foreign_key_violations(
    source: DataFrame, column: str, target: DataFrame
) -> DataFrame:
    """Return one row with counts of source rows, nulls in ``column``, and keys missing from ``target``.

    Uses a union and aggregation instead of a join, so duplicate keys on either side are combined early.
    """
    key, n_rows = col(column), col("n")
    key_counts = (
        source.select(key, lit(False).alias("in_target"))
        .unionByName(target.select(key, lit(True).alias("in_target")))
        .groupBy(key)
        .agg(
            count_if(~col("in_target")).alias("n"),
            bool_or("in_target").alias("in_target"),
        )
    )
    is_dangling = key.isNotNull() & ~col("in_target")
    return key_counts.agg(
        sum_or_zero(n_rows).alias("n_rows"),
        sum_or_zero(when(key.isNull(), n_rows)).alias("n_null"),
        sum_or_zero(when(is_dangling, n_rows)).alias("n_dangling"),
        count_if(is_dangling).alias("n_dangling_values"),
    )


def reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that an inner join on each foreign key would drop."""
    warehouse = Warehouse(spark, folder)
    return union_all(
        count_foreign_key_violations(
            warehouse.read(source), column, warehouse.read(target)
        ).select(lit(f"{source.name}.{column}").alias("source_column"), "*")
        for source, column, target in FOREIGN_KEYS
    )


def usage_profile_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing months and duplicate, invalid-month, incomplete and unbalanced rows per contract or profile."""
    warehouse = Warehouse(spark, folder)
    row_count = col("count")
    value_columns = [
        name for name, dtype in USAGE_PROFILE.types.items() if dtype == "double"
    ]
    imbalance = F.abs(col("kwh") - (col("on_kwh") + col("off_kwh")))
    metrics = {
        "n_rows": row_count,
        "n_repeats": row_count - 1,
        "n_bad_month": when(isnull("mo") | ~is_valid_month(), row_count),
        "n_incomplete": when(greatest(*map(isnull, value_columns)), row_count),
        "n_unbalanced": when(imbalance > BALANCE_TOLERANCE_KWH, row_count),
    }
    profile_stats = (
        warehouse.read(USAGE_PROFILE)
        .where(isnotnull("row_id"))
        .groupBy(*USAGE_PROFILE.columns)
        .count()
        .groupBy("row_id")
        .agg(
            *(F.sum(expr).alias(name) for name, expr in metrics.items()),
            month_mask().alias("months"),
        )
    )
    missing_months = concat_matching_names(
        {str(mo): bit_get("months", lit(mo - 1)) == 0 for mo in MONTHS_OF_YEAR}
    )
    return (
        warehouse.read(CONTRACTS)
        .select("row_id", lit(True).alias("has_contract"))
        .join(profile_stats, "row_id", "full")
        .fillna({"has_contract": False, "months": 0, **dict.fromkeys(metrics, 0)})
        .select(
            "row_id", "has_contract", *metrics, missing_months.alias("missing_months")
        )
    )


def reconcile_accounts(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Check that each active account has exactly one registry entry, with an identical number and utility."""
    warehouse = Warehouse(spark, folder)
    active_accounts = (
        warehouse.read(CONTRACTS)
        .where(is_active(run_time) & isnotnull("account"))
        .join(warehouse.read(UTILITIES), "ldc", "left")
        .groupBy("account")
        .agg(F.max("ldc_id").alias("expected_ldc_id"))
        .withColumn("number", remove_apostrophes("account"))
    )
    registry_entries = (
        warehouse.read(ACCOUNTS)
        .groupBy(remove_apostrophes("acct_no").alias("number"))
        .agg(
            count("*").alias("n_entries"),
            F.max("acct_no").alias("acct_no"),
            F.max("ldc_id").alias("ldc_id"),
        )
    )
    status = first_matching_name(
        {
            "unregistered": col("n_entries") == 0,
            "duplicate": col("n_entries") > 1,
            "apostrophe": col("acct_no") != col("account"),
            "wrong_utility": ~col("ldc_id").eqNullSafe(col("expected_ldc_id")),
        },
        "ok",
    )
    joined = lookup_join(active_accounts, registry_entries, "number").fillna(
        {"n_entries": 0}
    )
    return joined.select(
        "account", "expected_ldc_id", "n_entries", status.alias("status")
    )
