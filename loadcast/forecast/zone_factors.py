"""Apply grid operators' zone factors to peak load contributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from loadcast.functions.months import explode_months
from loadcast.operators.joins import lookup_join

FACTOR_VALID_MONTHS = 12

# Maps each peak load contribution column to the zone factor column that scales it.
FACTOR_COLUMN_BY_MEASURE = {"net_plc": "net_factor", "cap_plc": "cap_factor"}


def with_zone_factors(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the factors in effect for each row's ``load_zone`` and ``month``, along with their ``eff_period``.

    A factor row is valid for twelve months from its ``eff_period`` unless a newer row supersedes
    it. Factor rows whose period has an invalid month are ignored. Missing factors default to 1.
    """
    effective_month = expr(
        "CAST(eff_period div 100 * 12 + eff_period % 100 - 1 AS int)"
    )
    effective_factors = (
        factors.where((col("eff_period") % 100).between(1, 12))
        .withColumn(
            "month",
            explode_months(effective_month, effective_month + FACTOR_VALID_MONTHS - 1),
        )
        .groupBy("load_zone", "month")
        .agg(
            F.max(struct("eff_period", *FACTOR_COLUMN_BY_MEASURE.values())).alias(
                "newest"
            )
        )
        .select("load_zone", "month", "newest.*")
    )
    return lookup_join(df, effective_factors, ["load_zone", "month"]).fillna(
        1.0, list(FACTOR_COLUMN_BY_MEASURE.values())
    )


def apply_zone_factors(usage: DataFrame, factors: DataFrame) -> DataFrame:
    """Multiply each row's peak load contributions by the zone factors in effect."""
    scaled_columns = {
        plc: col(plc) * col(factor) for plc, factor in FACTOR_COLUMN_BY_MEASURE.items()
    }
    return (
        with_zone_factors(usage, factors)
        .withColumns(scaled_columns)
        .select(usage.columns)
    )
