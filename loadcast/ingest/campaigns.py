"""Match contracts to the campaigns they were sold under."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from loadcast.functions.terms import is_open_ended, is_renewal
from loadcast.functions.values import MatchKey, as_column
from loadcast.ingest.feed import get_latest_pending, with_utility
from loadcast.operators.joins import lookup_join
from loadcast.operators.merge import update_rows
from loadcast.rules import RENEWAL_CAMPAIGN, UNRESOLVED_CAMPAIGN
from loadcast.sources.release import publish_table
from loadcast.sources.scratch import materialize
from loadcast.sources.tables import CAMPAIGNS, CONTRACTS, ENROLLMENTS, UTILITIES
from loadcast.sources.warehouse import Warehouse


def with_campaign_id(
    df: DataFrame, utilities: DataFrame, campaigns: DataFrame, key: MatchKey = as_column
) -> DataFrame:
    """Add the utility's ``load_zone`` and look up ``campaign_id`` by campaign, offer and zone.

    Rows flagged ``renewing`` get the zone's renewal campaign, regardless of their original campaign and offer.
    """
    campaign_lookup = campaigns.groupBy(
        col("campaign").alias("sought_campaign"),
        coalesce("offer", lit("")).alias("sought_offer"),
        col("zone").alias("load_zone"),
    ).agg(F.min("campaign_id").alias("campaign_id"))
    renewal_campaign = when(col("renewing"), RENEWAL_CAMPAIGN)
    join_keys = {
        "sought_campaign": key(coalesce(renewal_campaign, "campaign")),
        "sought_offer": key(coalesce(renewal_campaign, "offer", lit(""))),
    }
    keyed = with_utility(df, utilities, key).drop("state").withColumns(join_keys)
    return (
        lookup_join(keyed, campaign_lookup, [*join_keys, "load_zone"])
        .drop(*join_keys)
        .fillna({"campaign_id": UNRESOLVED_CAMPAIGN})
    )


def is_unresolved() -> Column:
    """Return a predicate for contracts not yet matched to a campaign."""
    return col("campaign_id") == UNRESOLVED_CAMPAIGN


def compute_backfill_reassignments(
    contracts: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return unresolved contracts, with a new ``campaign_id`` where campaign and offer match in any zone."""
    campaign_lookup = campaigns.groupBy("campaign", "offer").agg(
        F.min("campaign_id").alias("campaign_id")
    )
    unresolved = contracts.where(is_unresolved()).drop("campaign_id")
    return lookup_join(unresolved, campaign_lookup, ["campaign", "offer"]).fillna(
        {"campaign_id": UNRESOLVED_CAMPAIGN}
    )


def apply_reassignments(contracts: DataFrame, reassignments: DataFrame) -> DataFrame:
    """Return all contracts, with ``campaign_id`` updated for those in ``reassignments``.

    Reassignments are computed on a small subset of rows and columns. They are joined to the
    full table only here, on its unique key.
    """
    return update_rows(
        contracts, reassignments.select(*CONTRACTS.key, "campaign_id"), CONTRACTS.key
    )


def publish_reassignments(
    warehouse: Warehouse, output: str | None, job: str, reassignments: DataFrame
) -> DataFrame:
    """Write the contracts with ``reassignments`` applied, and return each contract's old and new campaign ID.

    The reassignments include ``old_campaign_id``, which avoids joining the old table to the new one.
    """
    reassignments = materialize(
        reassignments.select(*CONTRACTS.key, "old_campaign_id", "campaign_id")
    )
    published = publish_table(
        warehouse,
        output,
        job,
        CONTRACTS,
        apply_reassignments(warehouse.read(CONTRACTS), reassignments),
    )
    old_campaign_id = coalesce("old_campaign_id", "campaign_id").alias(
        "old_campaign_id"
    )
    return lookup_join(
        published, reassignments.drop("campaign_id"), CONTRACTS.key
    ).select("acct_prod_id", old_campaign_id, "campaign_id")


def resolve_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaign ID the merge would assign to each pending contract, or -1 if its zone has no match.

    A contract is renewing if its enrollment is open-ended or it is already stored as a renewal.
    """
    warehouse = Warehouse(spark, folder)
    utilities = warehouse.read(UTILITIES)
    renewals = (
        warehouse.read(CONTRACTS).where(is_renewal()).select("acct_prod_id", "row_id")
    )
    pending = (
        get_latest_pending(warehouse.read(ENROLLMENTS), utilities)
        .join(renewals, "acct_prod_id", "left")
        .withColumn("renewing", is_open_ended() | isnotnull("row_id"))
    )
    resolved = with_campaign_id(pending, utilities, warehouse.read(CAMPAIGNS))
    return resolved.select("acct_prod_id", "load_zone", "renewing", "campaign_id")


def backfill_campaign(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill unresolved campaign IDs by matching on campaign name and offer across all zones.

    Writes the contracts and returns each contract's old and new campaign ID.
    """
    warehouse = Warehouse(spark, folder)
    reassignments = compute_backfill_reassignments(
        warehouse.read(CONTRACTS), warehouse.read(CAMPAIGNS)
    ).where(~is_unresolved())
    return publish_reassignments(
        warehouse,
        output,
        "backfill",
        reassignments.withColumn("old_campaign_id", lit(UNRESOLVED_CAMPAIGN)),
    )
