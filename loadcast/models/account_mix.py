"""Project the mix of fixed-term, renewal and inactive customers with a Markov chain per utility."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    element_at,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    shiftright,
    try_divide,
    when,
)

from loadcast.functions.months import to_month_index, next_month_start
from loadcast.functions.terms import effective_end, has_service, is_renewal
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.tables import CONTRACTS
from loadcast.sources.warehouse import Warehouse

STATUSES = ("term", "renewal", "none")
OBSERVED_TRANSITIONS = 12

_OBSERVATIONS = OBSERVED_TRANSITIONS + 1
_TRANSITIONS = [(origin, target) for origin in STATUSES for target in STATUSES]


def build_status_history(contracts: DataFrame, run_month: int) -> DataFrame:
    """Return one row per customer, with a bitmask per status marking the month starts at which it applied.

    Bit 0 is one year before ``run_month``, and the highest bit is ``run_month`` itself. Bitmasks let a
    customer's contracts be combined in a single aggregation without exploding them by month.
    """

    def build_mask_before(timestamp: Column) -> Column:
        n_bits = next_month_start(timestamp) - run_month + OBSERVED_TRANSITIONS
        return (
            call_function(
                "shiftleft", lit(1), greatest(least(n_bits, lit(_OBSERVATIONS)), lit(0))
            )
            - 1
        )

    service_mask = when(
        has_service(),
        build_mask_before(effective_end()) - build_mask_before(col("startdate")),
    )
    customers = (
        contracts.where(isnotnull("account"))
        .withColumn("serving", service_mask.otherwise(0))
        .groupBy("ldc", "account")
        .agg(
            bit_or("serving").alias("served"),
            bit_or(when(is_renewal(), 0).otherwise(col("serving"))).alias("term"),
        )
    )
    return customers.withColumns(
        {
            "renewal": col("served") - col("term"),
            "none": (1 << _OBSERVATIONS) - 1 - col("served"),
        }
    )


def compute_transition_rates(history: DataFrame) -> DataFrame:
    """Compute each utility's ``current`` count per status and its ``<origin>_<target>`` transition probabilities."""
    transition_counts = history.groupBy("ldc").agg(
        array(
            *(
                F.sum(shiftright(status, OBSERVED_TRANSITIONS)).cast("double")
                for status in STATUSES
            )
        ).alias("current"),
        *(
            F.sum(bit_count(col(origin).bitwiseAND(shiftright(target, 1)))).alias(
                f"{origin}_{target}"
            )
            for origin, target in _TRANSITIONS
        ),
    )

    def compute_rate(origin: str, target: str) -> Column:
        origin_total = sum(col(f"{origin}_{status}") for status in STATUSES)
        return coalesce(
            try_divide(f"{origin}_{target}", origin_total), lit(float(origin == target))
        )

    return transition_counts.withColumns(
        {
            f"{origin}_{target}": compute_rate(origin, target)
            for origin, target in _TRANSITIONS
        }
    )


def project_account_mix(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    months: int = 24,
) -> DataFrame:
    """Project monthly customer counts by utility and status, assuming last year's transition rates continue."""

    def append_next_month(acc: Column, _: Column) -> Column:
        latest_mix = element_at(acc, -1)
        next_mix = (
            sum(
                latest_mix[i] * col(f"{origin}_{target}")
                for i, origin in enumerate(STATUSES)
            )
            for target in STATUSES
        )
        return array_append(acc, array(*next_mix))

    rates = compute_transition_rates(
        build_status_history(
            Warehouse(spark, folder).read(CONTRACTS), to_month_index(run_time)
        )
    )
    projection = aggregate(
        array_repeat(lit(0), months), array("current"), append_next_month
    )
    return (
        rates.select("ldc", posexplode(projection).alias("months_ahead", "mix"))
        .withColumns({status: col("mix")[i] for i, status in enumerate(STATUSES)})
        .unpivot(["ldc", "months_ahead"], list(STATUSES), "status", "expected_accounts")
    )
