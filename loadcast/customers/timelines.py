"""Per-account contract timelines.

The data is skewed: placeholder and landlord accounts hold thousands of contracts, or a large share
of the portfolio. These jobs avoid comparing an account's contracts pairwise, and no account has to
fit in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    explode,
    isnotnull,
    lit,
    make_dt_interval,
    posexplode,
    struct,
    to_date,
    when,
)

from loadcast.catalog import classify_green_campaigns
from loadcast.functions.terms import effective_end, has_service, is_renewal
from loadcast.functions.values import first_matching_name
from loadcast.operators.graphs import find_roots
from loadcast.operators.joins import skew_join, lookup_join
from loadcast.operators.ordered import OrderedGroups
from loadcast.operators.sizes import materialize_unless_small
from loadcast.sources.scratch import materialize
from loadcast.sources.tables import CAMPAIGNS, CONTRACTS, OFFERS
from loadcast.sources.warehouse import Warehouse

# An account number identifies a customer only within one utility.
CUSTOMER_KEY = ("ldc", "account")

MAX_SERVICE_GAP_HOURS = 24


def get_served_contracts(contracts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return contracts with a non-null account and any service time, with ``effective_end`` and ``extra_columns``."""
    return contracts.where(isnotnull("account") & has_service()).select(
        "acct_prod_id",
        *CUSTOMER_KEY,
        "startdate",
        effective_end().alias("effective_end"),
        *extra_columns
    )


def overlapping_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return contracts that overlap other contracts of the same customer, with the number of overlaps.

    A contract overlaps every contract that starts before it ends, except itself and those that have
    ended by its start. A single sweep-line pass over start and end events computes both counts.
    """
    contracts = get_served_contracts(Warehouse(spark, folder).read(CONTRACTS))
    is_start = col("is_start")
    events = contracts.withColumn("is_start", explode(lit([False, True]))).withColumn(
        "moment", when(is_start, col("startdate")).otherwise(col("effective_end"))
    )
    running_counts = OrderedGroups.of(
        events, CUSTOMER_KEY, order=["moment", "is_start", "acct_prod_id"]
    ).with_sum_before(started=is_start.cast("int"), ended=(~is_start).cast("int"))
    return (
        running_counts.rows.groupBy(*contracts.columns)
        .agg(
            (F.sum(when(is_start, -col("ended")).otherwise(col("started"))) - 1).alias(
                "n_overlaps"
            )
        )
        .where(col("n_overlaps") > 0)
    )


def account_service_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each customer's contracts into continuous service spans, with the gap in days since the previous span.

    A gap of up to one day between contracts does not start a new span.
    """
    contracts = get_served_contracts(Warehouse(spark, folder).read(CONTRACTS))
    gap_cutoff = col("served_until") + make_dt_interval(
        hours=lit(MAX_SERVICE_GAP_HOURS)
    )
    is_span_start = coalesce(col("startdate") > gap_cutoff, lit(True))
    timeline = (
        OrderedGroups.of(contracts, CUSTOMER_KEY, order=["startdate", "acct_prod_id"])
        .with_max_before(served_until="effective_end")
        .with_sum_before(earlier_spans=is_span_start.cast("int"))
    )
    span_no = (col("earlier_spans") + is_span_start.cast("int")).cast("int")
    return timeline.rows.groupBy(*CUSTOMER_KEY, span_no.alias("span_no")).agg(
        F.min("startdate").alias("span_start"),
        F.max("effective_end").alias("span_end"),
        count("*").alias("n_contracts"),
        F.max(when(is_span_start, datediff("startdate", "served_until"))).alias(
            "gap_days"
        ),
    )


def product_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count account transitions between contract types, using ``none`` when there is no next contract."""
    warehouse = Warehouse(spark, folder)
    contracts = warehouse.read(CONTRACTS).dropna(subset=["account", "startdate"])
    energy_type = first_matching_name(
        {"green": col("is_green"), "brown": ~col("is_green")}, "unknown"
    )
    contract_type = concat(
        energy_type, when(is_renewal(), "_renewal").otherwise("_term")
    )
    classified = lookup_join(
        contracts,
        classify_green_campaigns(warehouse.read(CAMPAIGNS), warehouse.read(OFFERS)),
        "campaign_id",
    ).select("account", "startdate", "acct_prod_id", contract_type.alias("from_kind"))
    timeline = OrderedGroups.of(
        materialize_unless_small(classified),
        ["account"],
        order=["startdate", "acct_prod_id"],
    )
    return (
        timeline.with_next(to_kind="from_kind")
        .rows.fillna({"to_kind": "none"})
        .groupBy("from_kind", "to_kind")
        .agg(count("*").alias("n_moves"), count_distinct("account").alias("n_accounts"))
        .withColumn(
            "move_share",
            col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_kind")),
        )
    )


def find_renewal_links(contracts: DataFrame) -> DataFrame:
    """Return each ``acct_prod_id`` that renews an earlier contract of the same customer, with its ``previous_id``.

    Each contract emits a lookup row on its start date and candidate predecessor rows on its end date
    and the following day. Within each customer and day, a running maximum over candidates that started
    earlier selects the one with the latest end, breaking ties by lowest id.
    """
    end_day = to_date("effective_end")
    events = contracts.select(
        "*",
        posexplode(array(to_date("startdate"), end_day, end_day + 1)).alias(
            "role", "day"
        ),
    )
    is_candidate = col("role") > 0
    candidate = struct(
        "effective_end", bitwise_not("acct_prod_id").alias("inverted_id")
    )
    matched = OrderedGroups.of(
        events, [*CUSTOMER_KEY, "day"], order=["startdate", "role", "acct_prod_id"]
    ).with_max_before(best=when(is_candidate, candidate))
    return matched.rows.where(~is_candidate & isnotnull("best")).select(
        "acct_prod_id", bitwise_not("best.inverted_id").alias("previous_id")
    )


def renewal_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each served contract to the root of its continuous renewal chain, where the customer was acquired."""
    contracts = get_served_contracts(
        Warehouse(spark, folder).read(CONTRACTS), "campaign_id"
    )
    links = materialize(find_renewal_links(contracts))
    roots = find_roots(links.toDF("node", "parent")).withColumnRenamed(
        "node", "acct_prod_id"
    )
    origin = struct(
        col("acct_prod_id").alias("root_id"),
        col("campaign_id").alias("root_campaign_id"),
        col("startdate").alias("customer_since"),
    )
    origins = contracts.select(
        col("acct_prod_id").alias("root"), origin.alias("origin")
    )
    chains = skew_join(roots, origins, "root").join(links, "acct_prod_id")
    return (
        contracts.join(chains, "acct_prod_id", "left")
        .withColumns(
            {"origin": coalesce("origin", origin), "depth": coalesce("depth", lit(0))}
        )
        .select(
            *links.columns,
            "origin.root_id",
            "depth",
            "origin.root_campaign_id",
            "origin.customer_since"
        )
    )
