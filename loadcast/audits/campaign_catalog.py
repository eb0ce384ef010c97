"""Audits for missing and duplicate entries in the campaign table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from loadcast.functions.terms import effective_end, has_service
from loadcast.functions.values import timestamp_ntz_literal
from loadcast.operators.joins import lookup_join
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.tables import CAMPAIGNS, CONTRACTS, USAGE_PROFILE, UTILITIES
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.profiles import with_annual_kwh


def missing_campaigns(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report unexpired contracts with no matching campaign, and their unhedged annual load.

    Results are grouped by campaign, offer and load zone.
    """
    warehouse = Warehouse(spark, folder)
    unexpired = warehouse.read(CONTRACTS).where(
        has_service() & (effective_end() > timestamp_ntz_literal(run_time))
    )
    unmatched = lookup_join(
        unexpired,
        warehouse.read(CAMPAIGNS).select("campaign_id"),
        "campaign_id",
        "left_anti",
    )
    return (
        with_annual_kwh(
            unmatched.join(warehouse.read(UTILITIES), "ldc", "left"),
            warehouse.read(USAGE_PROFILE),
        )
        .groupBy("campaign", "offer", "load_zone")
        .agg(
            count("*").alias("n_contracts"),
            F.sum("annual_kwh").alias("annual_kwh"),
            F.min("startdate").alias("first_start"),
        )
    )


def ambiguous_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate (campaign, offer, zone) keys and count the contracts not under the lowest campaign id.

    Ingest always selects the lowest id, so these contracts switch campaign on their next feed row.
    If ``offers_differ`` is true, their price changes too.
    """
    warehouse = Warehouse(spark, folder)
    contract_counts = warehouse.read(CONTRACTS).groupBy("campaign_id").count()
    offercode = struct("offercode")
    return (
        warehouse.read(CAMPAIGNS)
        .dropna(subset=["campaign", "zone"])
        .join(contract_counts, "campaign_id", "left")
        .fillna({"offer": "", "count": 0})
        .groupBy("campaign", "offer", "zone")
        .agg(
            count("*").alias("n_campaigns"),
            F.min("campaign_id").alias("chosen_campaign_id"),
            (F.min(offercode) != F.max(offercode)).alias("offers_differ"),
            (F.sum("count") - min_by("count", "campaign_id")).alias(
                "n_contracts_elsewhere"
            ),
        )
        .where(col("n_campaigns") > 1)
    )
