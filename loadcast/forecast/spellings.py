"""Restore the warehouse's original spellings when publishing a case-insensitive run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from loadcast.operators.joins import lookup_join
from loadcast.sources.caseless import CASE_INSENSITIVE_COLUMNS, CaseInsensitiveWarehouse
from loadcast.sources.tables import FORECAST, OFFERS


def restore_offer_spelling(
    offer_months: DataFrame, warehouse: CaseInsensitiveWarehouse
) -> DataFrame:
    """Replace the normalized offer code, utility and product with the original values from the offers table."""
    text_columns = CASE_INSENSITIVE_COLUMNS[OFFERS]
    offers = warehouse.read_as_spelled(OFFERS).select(
        warehouse.match_key("offercode").alias("key"), *text_columns
    )
    return lookup_join(
        offer_months.withColumnRenamed("offercode", "key").drop(*text_columns),
        offers,
        "key",
        "inner",
    ).drop("key")


def drop_superseded_spellings(
    offer_months: DataFrame,
    warehouse: CaseInsensitiveWarehouse,
    keep_stale_months: bool,
) -> DataFrame:
    """Return the stored forecast without rows that ``offer_months`` replaces under a differently spelled offer code."""
    join_keys = ["key", "yr", "mo"] if keep_stale_months else ["key"]
    normalized_code = warehouse.match_key("offercode")
    new_spellings = (
        offer_months.withColumn("key", normalized_code)
        .select(*join_keys, col("offercode").alias("spelling"))
        .distinct()
    )
    forecast = lookup_join(
        warehouse.read(FORECAST).withColumn("key", normalized_code),
        new_spellings,
        join_keys,
    )
    return forecast.where(
        isnull("spelling") | (col("spelling") == col("offercode"))
    ).select(FORECAST.columns)
