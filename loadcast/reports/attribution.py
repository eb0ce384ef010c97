"""Attribution of the changes in hedged load that an ingest would cause."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from loadcast.forecast.expansion import with_retention, with_service_months
from loadcast.forecast.rollups import get_hedged_campaigns, apply_variable_curve
from loadcast.functions.hedging import retained_share, served_energy
from loadcast.functions.months import (
    MonthRange,
    explode_months,
    to_month_index,
    month_of_year,
    year_and_month,
)
from loadcast.functions.terms import effective_end
from loadcast.functions.values import first_matching_name
from loadcast.operators.joins import lookup_join
from loadcast.plans.ingest import build_ingested_contracts
from loadcast.rules import DEFAULT_RUN_TIME, FORECAST_CALENDAR
from loadcast.sources.scratch import frees_scratch, materialize
from loadcast.sources.tables import (
    CONTRACTS,
    ENROLLMENTS,
    HEDGE_RATIOS,
    UTILITIES,
    VARIABLE_CURVE,
)
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.compaction import read_profile_for_sums
from loadcast.usage.profiles import aggregate_yearly_energy

# Change causes for existing contracts, in precedence order, mapped to the columns compared to detect them.
CAUSES = {
    "campaign": ["campaign_id"],
    "drop": ["dropdate"],
    "dates": ["startdate", "enddate"],
    "utility": ["ldc"],
    "hedge_version": ["hrr_id"],
}
SIDES = ("before", "after")


def build_contract_states(existing: DataFrame, ingested: DataFrame) -> DataFrame:
    """Return each contract's terms with the change ``cause``, flagged ``before``, ``after`` or both if unchanged."""
    terms = struct(
        "row_id", "term", *(name for columns in CAUSES.values() for name in columns)
    )
    old, new = col("old"), col("new")

    def has_changed(columns: list[str]) -> Column:
        return struct(*(old[name] for name in columns)) != struct(
            *(new[name] for name in columns)
        )

    def build_state(state_terms: Column, before: Column | bool, after: bool) -> Column:
        return struct(
            state_terms.alias("terms"),
            lit(before).alias("before"),
            lit(after).alias("after"),
        )

    cause_conditions = {
        "new": old.isNull(),
        **{cause: has_changed(columns) for cause, columns in CAUSES.items()},
    }
    states = array(
        build_state(when(old != new, old), True, False),
        build_state(new, old.eqNullSafe(new), True),
    )
    return (
        ingested.select("acct_prod_id", terms.alias("new"))
        .join(
            existing.select("acct_prod_id", terms.alias("old")), "acct_prod_id", "left"
        )
        .select(
            first_matching_name(cause_conditions, "unchanged").alias("cause"),
            inline(states),
        )
        .where(isnotnull("terms"))
        .select("cause", *SIDES, "terms.*")
    )


@frees_scratch
def explain_load_change(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    calendar: MonthRange = FORECAST_CALENDAR,
) -> DataFrame:
    """Dry-run an ingest and return hedged energy before and after it, by offer, upcoming month and cause.

    A contract's cause is the first match among ``new``, ``campaign``, ``drop``, ``dates``, ``utility``
    and ``hedge_version``, defaulting to ``unchanged``. The before and after states are each
    attributed to their own offer, regardless of flags. No table is modified.
    """
    warehouse = Warehouse(spark, folder)
    run_month = to_month_index(run_time)
    states = build_contract_states(
        warehouse.read(CONTRACTS),
        build_ingested_contracts(warehouse, warehouse.read(ENROLLMENTS), run_time),
    )
    upcoming = materialize(with_service_months(states, calendar.since(run_month)))
    contracts = with_retention(
        upcoming, warehouse.read(UTILITIES), warehouse.read(HEDGE_RATIOS)
    )
    energy = element_at("energy", month_of_year("month"))
    retention_factor = when(col("is_variable"), 1.0).otherwise(
        retained_share(run_month)
    )
    kwh = served_energy(energy, effective_end()) * retention_factor
    totals = (
        lookup_join(contracts, get_hedged_campaigns(warehouse), "campaign_id", "inner")
        .join(aggregate_yearly_energy(read_profile_for_sums(warehouse)), "row_id")
        .withColumn("month", explode_months("first_month", "last_month"))
        .where(energy.isNotNull())
        .groupBy("offercode", "is_variable", "offer_state", "month", "cause")
        .agg(
            *(count_if(side).alias(f"n_{side}") for side in SIDES),
            *(F.sum(when(col(side), kwh)).alias(f"{side}_kwh") for side in SIDES),
        )
    )
    kwh_cols = [f"{side}_kwh" for side in SIDES]
    scaled = apply_variable_curve(
        totals, warehouse.read(VARIABLE_CURVE), run_month, kwh_cols
    ).fillna(0.0, kwh_cols)
    return scaled.select(
        "offercode", *year_and_month(), "cause", "n_before", "n_after", *kwh_cols
    )
