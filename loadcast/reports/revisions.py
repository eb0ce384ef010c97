"""Reports on forecast revisions between snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from loadcast.forecast.snapshots import (
    CURRENT_VERSION,
    filter_timestamped_snapshots,
    snapshot_month,
)
from loadcast.sources.tables import FORECAST, FORECAST_HISTORY
from loadcast.sources.warehouse import Warehouse


def forecast_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Count the months added, removed and changed per run and offer, and sum the absolute energy change.

    Each offer-month has few versions, so they are shuffled once and compared using lag and lead,
    instead of joining each snapshot to the next.
    """
    warehouse = Warehouse(spark, folder)
    snapshots = filter_timestamped_snapshots(
        warehouse.read(FORECAST_HISTORY)
    ).withColumnRenamed("snapshot_name", "version")
    all_versions = snapshots.unionByName(
        warehouse.read(FORECAST).withColumn("version", lit(CURRENT_VERSION))
    )
    version_window = Window.partitionBy(*FORECAST.key).orderBy("place")
    version_index = col("place")
    with_adjacent = all_versions.join(
        _version_sequence(snapshots), "version"
    ).withColumns(
        {
            "was_there": lag(version_index)
            .over(version_window)
            .eqNullSafe(version_index - 1),
            "stays": lead(version_index)
            .over(version_window)
            .eqNullSafe(version_index + 1),
            "next_usg": lead("tot_usg").over(version_window),
        }
    )
    kwh = coalesce("tot_usg", lit(0.0))
    next_kwh = coalesce("next_usg", lit(0.0))
    added = when(~col("was_there"), _drift_event("added", "before", "version", kwh))
    removed_or_changed = when(
        ~col("stays"), _drift_event("removed", "version", "after", kwh)
    ).when(
        ~col("tot_usg").eqNullSafe(col("next_usg")),
        _drift_event("changed", "version", "after", next_kwh - kwh),
    )
    return (
        with_adjacent.select("offercode", inline(array(added, removed_or_changed)))
        .dropna(subset=["from_version", "to_version"])
        .groupBy("from_version", "to_version", "offercode")
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"n_{kind}")
                for kind in ("added", "removed", "changed")
            ),
            F.sum("moved_kwh").alias("moved_kwh"),
        )
    )


def _version_sequence(snapshots: DataFrame) -> DataFrame:
    """Return each version's index (``place``), predecessor (``before``) and successor (``after``).

    Snapshot retention keeps the collected list of versions small.
    """
    versions = (
        snapshots.select("version")
        .distinct()
        .agg(sort_array(collect_list("version")).alias("names"))
    )
    return (
        versions.select(array_append("names", CURRENT_VERSION).alias("names"))
        .select("names", posexplode("names").alias("place", "version"))
        .withColumns(
            {
                "before": get("names", col("place") - 1),
                "after": get("names", col("place") + 1),
            }
        )
        .drop("names")
    )


def _drift_event(
    kind: str, from_version_col: str, to_version_col: str, delta_kwh: Column
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        col(from_version_col).alias("from_version"),
        col(to_version_col).alias("to_version"),
        F.abs(delta_kwh).alias("moved_kwh"),
    )


def forecast_revision_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Measure revisions between the snapshots and the current forecast, by product and lead time in months."""
    warehouse = Warehouse(spark, folder)
    lead_months = col("yr") * 12 + col("mo") - 1 - snapshot_month()
    snapshots = (
        filter_timestamped_snapshots(warehouse.read(FORECAST_HISTORY))
        .select(
            *FORECAST.key,
            lead_months.alias("lead_months"),
            col("tot_usg").alias("earlier"),
        )
        .where(isnotnull("earlier") & (col("lead_months") >= 0))
    )
    current = (
        warehouse.read(FORECAST)
        .where(isnotnull("tot_usg"))
        .select(*FORECAST.key, "product", "tot_usg")
    )
    abs_revision_kwh = F.sum(F.abs(col("earlier") - col("tot_usg")))
    return (
        snapshots.join(current, list(FORECAST.key))
        .groupBy("product", "lead_months")
        .agg(
            count("*").alias("n_pairs"),
            F.sum("earlier").alias("earlier_kwh"),
            F.sum("tot_usg").alias("current_kwh"),
            try_divide(abs_revision_kwh, F.sum(F.abs("tot_usg"))).alias(
                "revision_share"
            ),
        )
    )
