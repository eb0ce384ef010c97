"""Reassign auto-renewals to a green campaign when a customer's green fixed term expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, every, isnotnull, when

from loadcast.catalog import classify_green_campaigns, classify_offers
from loadcast.functions.terms import effective_end, is_fixed_term, is_renewal
from loadcast.functions.values import first_matching_name
from loadcast.ingest.campaigns import publish_reassignments
from loadcast.operators.joins import lookup_join
from loadcast.operators.sizes import fits_broadcast, materialize_unless_small
from loadcast.sources.tables import CAMPAIGNS, CONTRACTS, OFFERS, PRODUCTS, UTILITIES
from loadcast.sources.warehouse import Warehouse


def compute_green_status(
    contracts: DataFrame, campaigns: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compute ``green_end``, ``brown_end`` and ``status`` for each account with a green term that has an end date.

    A single conditional aggregation compares green and brown terms, avoiding a self-join.
    """
    terms = contracts.where(is_fixed_term() & isnotnull("account")).select(
        "account", "campaign_id", effective_end().alias("end")
    )
    is_green = col("is_green")
    status = first_matching_name(
        {
            "green_only": col("only_green"),
            "brown_last": col("brown_end") >= col("green_end"),
        },
        "eligible",
    )
    return (
        lookup_join(
            terms, classify_green_campaigns(campaigns, offers), "campaign_id", "inner"
        )
        .groupBy("account")
        .agg(
            F.max(when(is_green, col("end"))).alias("green_end"),
            F.max(when(~is_green, col("end"))).alias("brown_end"),
            every(is_green).alias("only_green"),
        )
        .where(isnotnull("green_end"))
        .select("account", "green_end", "brown_end", status.alias("status"))
    )


def get_green_target_campaigns(
    campaigns: DataFrame, offers: DataFrame, utilities: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the lowest ``campaign_id`` per ``load_zone`` with a green variable-rate offer priced in that zone."""
    green_variable_offers = (
        classify_offers(offers, utilities, products)
        .where(col("is_variable") & (col("green_perc") > 0) & isnotnull("offer_zone"))
        .select("offercode", col("offer_zone").alias("load_zone"))
    )
    candidates = lookup_join(campaigns, green_variable_offers, "offercode", "inner")
    return candidates.groupBy("load_zone").agg(
        F.min("campaign_id").alias("campaign_id")
    )


def compute_green_reassignments(
    contracts: DataFrame,
    green_status: DataFrame,
    warehouse: Warehouse,
    include_green_only: bool,
) -> DataFrame:
    """Return the ``old_campaign_id`` and new ``campaign_id`` of each renewal after an account's last green term.

    Accounts that never had a brown term are excluded unless ``include_green_only`` is set.
    """
    utilities = warehouse.read(UTILITIES)
    statuses = ["eligible", "green_only"] if include_green_only else ["eligible"]
    eligible = materialize_unless_small(
        green_status.where(col("status").isin(statuses)).select("account", "green_end")
    )
    renewals = contracts.where(
        is_renewal() & (col("startdate") != col("enddate"))
    ).join(utilities, "ldc")
    eligible_renewals = (
        lookup_join(renewals, eligible, "account", "inner")
        .where(col("startdate") >= col("green_end"))
        .select(
            "acct_prod_id", col("campaign_id").alias("old_campaign_id"), "load_zone"
        )
    )
    targets = get_green_target_campaigns(
        warehouse.read(CAMPAIGNS),
        warehouse.read(OFFERS),
        utilities,
        warehouse.read(PRODUCTS),
    )
    if fits_broadcast(utilities):
        # Safe to broadcast: there is at most one target per utility, regardless of the number of campaigns.
        targets = broadcast(targets)
    return eligible_renewals.join(targets, "load_zone").drop("load_zone")


def green_after_brown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each green account's latest green and brown end dates and its rollover status.

    The status is ``eligible`` if a green term ended last, ``brown_last`` if not, and ``green_only``
    if the account never had a brown term.
    """
    warehouse = Warehouse(spark, folder)
    return compute_green_status(
        warehouse.read(CONTRACTS), warehouse.read(CAMPAIGNS), warehouse.read(OFFERS)
    )


def green_campaign_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's target campaign for green renewals. Renewals in zones without one are not reassigned."""
    warehouse = Warehouse(spark, folder)
    return get_green_target_campaigns(
        *map(warehouse.read, (CAMPAIGNS, OFFERS, UTILITIES, PRODUCTS))
    )


def green_rollover(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    include_green_only: bool = False,
) -> DataFrame:
    """Reassign renewals that follow a green term to their zone's green variable-rate campaign.

    Writes the contracts and returns each contract's old and new campaign ID.
    """
    warehouse = Warehouse(spark, folder)
    contracts = warehouse.read(CONTRACTS)
    green_status = compute_green_status(
        contracts, warehouse.read(CAMPAIGNS), warehouse.read(OFFERS)
    )
    return publish_reassignments(
        warehouse,
        output,
        "rollover",
        compute_green_reassignments(
            contracts, green_status, warehouse, include_green_only
        ),
    )
