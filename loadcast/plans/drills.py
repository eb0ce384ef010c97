"""Failure recovery checks: interrupt a job partway through, restart it, and return its output.

They verify that an interrupted nightly run can be safely rerun on a given storage system.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from loadcast.forecast.snapshots import CURRENT_VERSION
from loadcast.operators.joins import lookup_join
from loadcast.plans.ingest import IngestJob
from loadcast.plans.refresh import RefreshJob
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.tables import ACCOUNTS, CONTRACTS, FORECAST, FORECAST_HISTORY
from loadcast.sources.warehouse import Warehouse


def ingest_restart(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Interrupt an ingest between its two writes, restart it, and return each contract with its registered utility."""
    interrupted_job = IngestJob(Warehouse(spark, folder), output, run_time)
    snapshot = Warehouse(spark, str(interrupted_job.release.root))
    interrupted_job.write_contracts()
    _require_unchanged(snapshot)

    published = IngestJob(Warehouse(spark, folder), snapshot.folder, run_time).run()
    contracts = published.read(CONTRACTS).select(
        "acct_prod_id",
        "row_id",
        "campaign_id",
        "account",
        "enddate",
        "auto_renew",
        "recalc",
    )
    return lookup_join(
        contracts,
        published.read(ACCOUNTS).withColumnRenamed("acct_no", "account"),
        "account",
    )


def refresh_restart(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Interrupt a refresh before it clears the flags, restart it, and return totals by version and offer."""
    interrupted_job = RefreshJob(Warehouse(spark, folder), output, run_time)
    snapshot = Warehouse(spark, str(interrupted_job.release.root))
    interrupted_job.write_backup()
    interrupted_job.write_forecast()
    _require_unchanged(snapshot)

    published = RefreshJob(Warehouse(spark, folder), snapshot.folder, run_time).run()
    current_forecast = published.read(FORECAST).withColumn(
        "snapshot_name", lit(CURRENT_VERSION)
    )
    return (
        published.read(FORECAST_HISTORY)
        .unionByName(current_forecast)
        .groupBy(col("snapshot_name").alias("version_name"), "offercode")
        .agg(count("*").alias("n_months"), F.sum("tot_usg").alias("tot_usg"))
    )


def _require_unchanged(snapshot: Warehouse) -> None:
    if Warehouse(snapshot.spark, snapshot.folder).locations() != snapshot.locations():
        raise RuntimeError(
            f"readers of {snapshot.folder} can see the work of an unfinished run"
        )
