"""Manage the ``recalc`` flag, which marks a contract for forecast recalculation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadcast.operators.merge import update_rows
from loadcast.operators.sizes import materialize_unless_small
from loadcast.sources.release import publish_table
from loadcast.sources.tables import CONTRACTS
from loadcast.sources.warehouse import Warehouse


def get_flagged_campaigns(contracts: DataFrame) -> DataFrame:
    """Return each distinct ``campaign_id`` that has a flagged contract.

    Totals are overwritten in full, so the entire campaign must be recomputed.
    """
    return contracts.where(col("recalc") == 1).select("campaign_id").distinct()


def propagate_flags(contracts: DataFrame) -> DataFrame:
    """Set ``recalc`` on every contract in a flagged campaign."""
    flagged_campaigns = materialize_unless_small(get_flagged_campaigns(contracts))
    return update_rows(
        contracts, flagged_campaigns.withColumn("recalc", lit(1)), ["campaign_id"]
    )


def clear_flags(contracts: DataFrame) -> DataFrame:
    """Clear ``recalc`` on all contracts, including those the forecast skipped."""
    return contracts.withColumn("recalc", lit(0))


def propagate_recalc(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flag every contract that shares a campaign with a flagged contract.

    Writes the contracts and returns their old and new flag values. The refresh does not need
    this write because it selects by campaign directly.
    """
    warehouse = Warehouse(spark, folder)
    updated_contracts = propagate_flags(
        warehouse.read(CONTRACTS).withColumn("old_recalc", col("recalc"))
    )
    publish_table(warehouse, output, "propagate", CONTRACTS, updated_contracts)
    return updated_contracts.select(
        "acct_prod_id", "campaign_id", "old_recalc", "recalc"
    )


def reset_recalc(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clear every contract's flag without running the forecast, and return the written contracts."""
    warehouse = Warehouse(spark, folder)
    return publish_table(
        warehouse, output, "reset", CONTRACTS, clear_flags(warehouse.read(CONTRACTS))
    )
