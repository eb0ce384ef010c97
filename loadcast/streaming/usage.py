"""Incremental aggregation of usage profiles as the utilities deliver them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadcast.catalog import filter_active_campaigns
from loadcast.functions.terms import is_active
from loadcast.operators.joins import lookup_join, filter_by_keys
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.release import Release
from loadcast.sources.scratch import materialize
from loadcast.sources.tables import CAMPAIGNS, CONTRACTS, USAGE_PROFILE, Table
from loadcast.sources.warehouse import Warehouse
from loadcast.streaming.base import MergeStream
from loadcast.usage.profiles import is_valid_month

ACTIVE_OFFERS = Table(
    "active_contract_offers", "row_id bigint, offercode string", key=("row_id",)
)
OFFER_USAGE = Table(
    "offer_usage",
    "offercode string, mo int, n_readings bigint, kwh double, on_kwh double, peak_demand double",
    key=("offercode", "mo"),
)


class OfferUsageStream(MergeStream):
    """Adds each micro-batch of readings to the running totals per offer.

    The output table serves as the state. A streaming aggregation would have to join every reading
    to its contract first, whereas this pre-aggregates each batch by contract before the join.
    """

    name = "offer-usage"
    source = USAGE_PROFILE
    target = OFFER_USAGE

    def prepare(self, release: Release) -> None:
        super().prepare(release)
        warehouse = release.source
        offers = (
            filter_active_campaigns(warehouse.read(CAMPAIGNS))
            .select("campaign_id", "offercode")
            .dropna()
        )
        active = warehouse.read(CONTRACTS).where(is_active(self.run_time))
        release.replace(
            ACTIVE_OFFERS,
            lookup_join(active, offers, "campaign_id", "inner").sortWithinPartitions(
                "row_id"
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.where(is_valid_month()).withColumn("n_readings", lit(1))

    def merge(self, batch: DataFrame, release: Release) -> None:
        contract_totals = materialize(_sum_monthly_usage(batch, "row_id"), self.spark)
        offers = filter_by_keys(
            self.baseline.read(ACTIVE_OFFERS), contract_totals, "row_id"
        )
        batch_totals = materialize(
            _sum_monthly_usage(contract_totals.join(offers, "row_id"), "offercode")
        )
        affected_usage = filter_by_keys(
            release.source.read(OFFER_USAGE), batch_totals, "offercode"
        )
        previous_totals = affected_usage.join(
            batch_totals, list(OFFER_USAGE.key), "left_semi"
        )
        release.upsert(
            OFFER_USAGE,
            _sum_monthly_usage(previous_totals.unionByName(batch_totals), "offercode"),
        )


def _sum_monthly_usage(df: DataFrame, group_key: str) -> DataFrame:
    measures = [name for name in OFFER_USAGE.columns if name not in OFFER_USAGE.key]
    return df.groupBy(group_key, "mo").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def stream_offer_usage(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    inbox: str | None = None,
) -> DataFrame:
    """Update ``offer_usage`` with the unhedged usage of active contracts by offer and calendar month."""
    return OfferUsageStream(Warehouse(spark, folder), output, run_time).catch_up(inbox)
