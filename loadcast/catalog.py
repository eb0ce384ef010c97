"""Product catalog helpers that classify offers by product type and campaigns as green or brown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from loadcast.operators.joins import lookup_join
from loadcast.rules import VARIABLE_PRODUCT_TYPE


def classify_offers(
    offers: DataFrame, utilities: DataFrame, products: DataFrame
) -> DataFrame:
    """Return offers with a known product type, adding ``is_variable``, ``offer_state`` and ``offer_zone``.

    A product's type depends on the grid operator. Operator, state and zone all come from the
    offer's own utility, which often differs from the utility on its contracts.
    """
    locations = utilities.select(
        "ldc",
        "rto",
        col("state").alias("offer_state"),
        col("load_zone").alias("offer_zone"),
    )
    product_types = products.where(isnotnull("e_type")).select(
        "rto", "product", (col("e_type") == VARIABLE_PRODUCT_TYPE).alias("is_variable")
    )
    return (
        offers.join(locations, "ldc")
        .join(product_types, ["rto", "product"])
        .drop("rto")
    )


def is_on_hold() -> Column:
    """Return whether a campaign is on hold and excluded from the forecast. A null flag counts as on hold."""
    return isnull("muni_agg_hold") | (col("muni_agg_hold") != 0)


def filter_active_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return the campaigns to forecast, excluding those on hold."""
    return campaigns.where(~is_on_hold())


def classify_green_campaigns(campaigns: DataFrame, offers: DataFrame) -> DataFrame:
    """Return ``campaign_id`` and ``is_green``, which is true if the offer has any renewable share.

    Campaigns without an offer, or whose offer has a null or negative ``green_perc``, are excluded.
    """
    rated_offers = offers.where(col("green_perc") >= 0).select(
        "offercode", (col("green_perc") > 0).alias("is_green")
    )
    return lookup_join(
        campaigns.select("campaign_id", "offercode"), rated_offers, "offercode", "inner"
    ).drop("offercode")
