"""Stratified sampling of contracts for load research."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, lit, xxhash64

from loadcast.functions.terms import is_active
from loadcast.operators.joins import lookup_join
from loadcast.operators.ordered import OrderedGroups
from loadcast.operators.sizes import materialize_unless_small
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.tables import CONTRACTS
from loadcast.sources.warehouse import Warehouse

STRATUM = ("ldc", "rate_code")


def sample_load_research(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a weighted sample of one in every ``one_in`` active contracts, rounded up, per utility and rate.

    Contracts are ranked by a hash of their ID and ``seed``, and the lowest hashes are selected. The
    sample therefore has an exact size and does not depend on row order or partitioning.
    """
    active = (
        Warehouse(spark, folder)
        .read(CONTRACTS)
        .where(is_active(run_time))
        .select("acct_prod_id", *STRATUM)
    )
    stratum_sizes = materialize_unless_small(
        active.groupBy(*STRATUM).agg(count("*").alias("stratum_size"))
    )
    hashed = active.withColumn("lot", xxhash64(lit(seed), "acct_prod_id"))
    ranked = (
        OrderedGroups.of(hashed, STRATUM, order=["lot", "acct_prod_id"])
        .with_position("place")
        .rows
    )
    sample_size = ceil(col("stratum_size") / one_in)
    return (
        lookup_join(ranked, stratum_sizes, STRATUM, "inner", match_nulls=True)
        .where(col("place") <= sample_size)
        .select(
            *active.columns,
            "stratum_size",
            (col("stratum_size") / sample_size).alias("weight")
        )
    )
