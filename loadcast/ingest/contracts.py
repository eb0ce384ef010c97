"""Merge the enrollment feed into the contract table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from loadcast.forecast.flags import get_flagged_campaigns
from loadcast.functions.months import to_month_index
from loadcast.functions.terms import is_pending, is_renewal
from loadcast.functions.values import (
    MatchKey,
    as_column,
    first_matching_name,
    timestamp_ntz_literal,
    concat_matching_names,
)
from loadcast.ingest.campaigns import with_campaign_id
from loadcast.ingest.feed import normalize, row_precedence_struct, with_utility
from loadcast.ingest.hedge_versions import with_effective_version
from loadcast.operators.joins import lookup_join
from loadcast.operators.merge import union_all, update_rows
from loadcast.operators.ordered import OrderedGroups
from loadcast.operators.sizes import materialize_unless_small
from loadcast.rules import DEFAULT_RUN_TIME, NEVER_DATE
from loadcast.sources.release import publish_table
from loadcast.sources.scratch import materialize, scratch_scope
from loadcast.sources.tables import (
    CAMPAIGNS,
    CONTRACTS,
    ENROLLMENTS,
    HEDGE_RATIOS,
    UTILITIES,
)
from loadcast.sources.warehouse import Warehouse

# Columns the feed can update on an existing contract, in addition to date_modified.
FEED_COLUMNS = (
    "ldc",
    "campaign_id",
    "campaign",
    "offer",
    "account",
    "startdate",
    "enddate",
    "dropdate",
    "hrr_id",
)

# Columns the feed sets only on insert.
INITIAL_COLUMNS = ("auto_renew", "term", "muni_agg", "date_provisioned")

# Columns populated later from the utility's usage report.
USAGE_REPORT_COLUMNS = ("hu_id", "rate_code", "load_profile", "hu_date")


def summarize_feed(
    enrollments: DataFrame,
    utilities: DataFrame,
    hedge_ratios: DataFrame,
    key: MatchKey = as_column,
) -> DataFrame:
    """Return each contract's latest raw pending row, with the ``hrr_id`` derived from all of its rows.

    Both are max aggregates, so they need only one scan and one shuffle, in batch or streaming mode.
    """
    return (
        with_effective_version(
            with_utility(enrollments, utilities, key), hedge_ratios, key
        )
        .groupBy("acct_prod_id")
        .agg(
            F.max(when(is_pending(), row_precedence_struct())).alias("row"),
            F.max("version").alias("version"),
        )
        .where(isnotnull("row"))
        .select("acct_prod_id", "row.*", "version.hrr_id")
    )


def compute_feed_changes(
    summary: DataFrame,
    contracts: DataFrame,
    utilities: DataFrame,
    campaigns: DataFrame,
    run_time: datetime,
    key: MatchKey = as_column,
) -> DataFrame:
    """Compute the values to upsert for each feed summary row; ``row_id`` is null for new contracts.

    An existing renewal always stays a renewal, and keeps its end date unless the incoming row is also a renewal.
    """
    existing = contracts.select(
        "acct_prod_id", "row_id", struct("auto_renew", "enddate").alias("stored")
    )
    is_existing_renewal = col("stored.auto_renew").eqNullSafe(1)
    keep_end_date = is_existing_renewal & ~is_renewal()
    changes = (
        normalize(summary, lit(to_month_index(run_time)))
        .join(existing, "acct_prod_id", "left")
        .withColumns(
            {
                "renewing": is_renewal() | is_existing_renewal,
                "enddate": when(keep_end_date, col("stored.enddate")).otherwise(
                    col("enddate")
                ),
                "auto_renew": coalesce("stored.auto_renew", "auto_renew"),
                "date_modified": timestamp_ntz_literal(run_time),
            }
        )
    )
    resolved = with_campaign_id(changes, utilities, campaigns, key)
    return resolved.select(
        "row_id", "acct_prod_id", *FEED_COLUMNS, "date_modified", *INITIAL_COLUMNS
    )


def read_feed_changes(
    warehouse: Warehouse, enrollments: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute the contract changes for the pending ``enrollments`` and materialize them for reuse."""
    utilities = warehouse.read(UTILITIES)
    key = warehouse.match_key
    summary = summarize_feed(
        enrollments, utilities, warehouse.read_as_spelled(HEDGE_RATIOS), key
    )
    return materialize(
        compute_feed_changes(
            summary,
            warehouse.read(CONTRACTS),
            utilities,
            warehouse.read(CAMPAIGNS),
            run_time,
            key,
        )
    )


def apply_contract_updates(contracts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to existing contracts. Updates do not set the ``recalc`` flag."""
    updates = changes.where(isnotnull("row_id")).select(
        *CONTRACTS.key, *FEED_COLUMNS, "date_modified"
    )
    return update_rows(contracts, updates, CONTRACTS.key)


def highest_row_id(contracts: DataFrame) -> int:
    """Return the maximum ``row_id``, or 0 if there is none."""
    return contracts.agg(F.max("row_id")).first()[0] or 0


def assign_new_contract_ids(changes: DataFrame, max_row_id: int) -> DataFrame:
    """Return the new contracts in the materialized ``changes``, with sequential IDs after ``max_row_id``.

    IDs are assigned in ``acct_prod_id`` order without gaps, so reruns are deterministic. This
    matters because usage profiles are joined on ``row_id``. Rows with a null ``row_id`` form a
    single group, which is split like any other skewed group when it is large.
    """
    inserts = OrderedGroups.of(
        changes.where(isnull("row_id")), keys=["row_id"], order=["acct_prod_id"]
    )
    return (
        inserts.with_position("place")
        .rows.withColumn("row_id", col("place") + max_row_id)
        .drop("place")
    )


def to_new_contract_rows(changes: DataFrame) -> DataFrame:
    """Conform ``changes`` to the contract schema, marking the rows as current and flagging them for recalculation."""
    defaults = {
        "muni_agg_hold": lit(0),
        "date_added": col("date_modified"),
        "date_dropped": timestamp_ntz_literal(NEVER_DATE),
        "is_current": lit(1),
        "recalc": lit(1),
        **dict.fromkeys(USAGE_REPORT_COLUMNS, lit(None)),
    }
    return CONTRACTS.conform(changes.withColumns(defaults))


def merge_changes(
    contracts: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing contracts with updates applied, and the new contracts with IDs assigned."""
    inserts = assign_new_contract_ids(changes, highest_row_id(contracts))
    return apply_contract_updates(contracts, changes), to_new_contract_rows(inserts)


def upsert_contracts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert pending enrollments into the contract table, and return the written table."""
    warehouse = Warehouse(spark, folder)
    with scratch_scope():
        parts = merge_changes(
            warehouse.read(CONTRACTS),
            read_feed_changes(warehouse, warehouse.read(ENROLLMENTS), run_time),
        )
        return publish_table(warehouse, output, "merge", CONTRACTS, union_all(parts))


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``row_id`` ingest will assign to each new contract, so its profile can be loaded in advance."""
    warehouse = Warehouse(spark, folder)
    contracts = warehouse.read(CONTRACTS)
    pending = with_utility(
        warehouse.read(ENROLLMENTS), warehouse.read(UTILITIES)
    ).where(is_pending())
    existing_ids = contracts.select("acct_prod_id", "row_id")
    incoming_ids = (
        pending.select("acct_prod_id")
        .distinct()
        .join(existing_ids, "acct_prod_id", "left")
    )
    return assign_new_contract_ids(
        materialize_unless_small(incoming_ids), highest_row_id(contracts)
    )


def contract_change_log(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Dry-run the merge and report the change type and changed columns for each incoming contract.

    Updates do not set the ``recalc`` flag. ``missed_by_refresh`` marks updates that the next
    incremental forecast would skip because nothing else flags their campaign.
    """
    warehouse = Warehouse(spark, folder)
    contracts = warehouse.read(CONTRACTS)
    changes = read_feed_changes(warehouse, warehouse.read(ENROLLMENTS), run_time)
    is_existing = isnotnull("row_id")
    merged = apply_contract_updates(contracts, changes).unionByName(
        to_new_contract_rows(changes.where(~is_existing))
    )
    flagged_campaigns = get_flagged_campaigns(merged).withColumn("refreshed", lit(True))
    old_values = contracts.select("acct_prod_id", struct(*FEED_COLUMNS).alias("before"))
    changed_columns = concat_matching_names(
        {
            name: is_existing & ~col(name).eqNullSafe(col("before")[name])
            for name in FEED_COLUMNS
        }
    )
    is_update = col("changed_columns") != ""
    diff = changes.join(old_values, "acct_prod_id", "left").withColumn(
        "changed_columns", changed_columns
    )
    return lookup_join(diff, flagged_campaigns, "campaign_id").select(
        "acct_prod_id",
        first_matching_name(
            {"insert": ~is_existing, "update": is_update}, "unchanged"
        ).alias("change_type"),
        "changed_columns",
        (is_update & isnull("refreshed")).alias("missed_by_refresh"),
    )
