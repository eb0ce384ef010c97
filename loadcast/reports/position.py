"""Hedge position and renewable energy obligations based on the published forecast."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, try_divide, when

from loadcast.functions.months import to_month_index, period, to_period
from loadcast.functions.values import first_matching_name, sum_or_zero
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.tables import FORECAST, OFFERS, UTILITIES
from loadcast.sources.warehouse import Warehouse

KILO_PER_MEGA = 1000

# Maps each position column to its source forecast measure.
POSITION_MEASURES = {
    "total_mwh": "tot_usg",
    "on_peak_mwh": "on_pk_usg",
    "off_peak_mwh": "off_pk_usg",
    "capacity_mw": "cap_plc",
}


def hedge_position_rollup(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Roll up energy and capacity for each upcoming month by load zone, by grid operator and in total.

    ``grain`` distinguishes a null zone or operator in a subtotal row from a missing value.
    """
    warehouse = Warehouse(spark, folder)
    grain = first_matching_name(
        {"total": grouping("rto") == 1, "rto": grouping("load_zone") == 1}, "zone"
    )
    group_cols = ["yr", "mo", "rto", "load_zone"]
    return (
        warehouse.read(FORECAST)
        .where(period() >= to_period(to_month_index(run_time)))
        .join(warehouse.read(UTILITIES), "ldc", "left")
        .groupingSets([group_cols, ["yr", "mo", "rto"], ["yr", "mo"]], *group_cols)
        .agg(
            grain.alias("grain"),
            count("*").alias("n_offers"),
            *(
                (F.sum(measure) / KILO_PER_MEGA).alias(name)
                for name, measure in POSITION_MEASURES.items()
            ),
        )
        .select("grain", "rto", "load_zone", "yr", "mo", "n_offers", *POSITION_MEASURES)
    )


def green_energy_obligation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the renewable energy to procure and the load with an unknown green share, by state and year."""
    warehouse = Warehouse(spark, folder)
    mwh = col("tot_usg") / KILO_PER_MEGA
    green_percent = col("green_perc")
    return (
        warehouse.read(FORECAST)
        .join(warehouse.read(UTILITIES), "ldc", "left")
        .groupBy("offercode", "state", "yr")
        .agg(F.sum("tot_usg").alias("tot_usg"))
        .join(warehouse.read(OFFERS), "offercode", "left")
        .groupBy("state", "yr")
        .agg(
            sum_or_zero(mwh).alias("total_mwh"),
            sum_or_zero(when(green_percent > 0, mwh * green_percent / 100)).alias(
                "green_mwh"
            ),
            sum_or_zero(when(green_percent.isNull(), mwh)).alias("unrated_mwh"),
        )
        .withColumn("green_share", try_divide("green_mwh", "total_mwh"))
    )
