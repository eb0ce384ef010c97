"""Entity resolution for account numbers linked by shared contracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, trim

from loadcast.functions.values import remove_apostrophes
from loadcast.operators.graphs import connected_components
from loadcast.operators.joins import skew_join
from loadcast.operators.sizes import materialize_unless_small
from loadcast.sources.scratch import frees_scratch, materialize
from loadcast.sources.tables import CONTRACTS, ENROLLMENTS
from loadcast.sources.warehouse import Warehouse


def get_contract_account_pairs(
    enrollments: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return distinct ``acct_prod_id`` and normalized ``account`` pairs, excluding blanks and all-zero placeholders."""
    account = trim(remove_apostrophes("account")).alias("account")
    return (
        enrollments.select("acct_prod_id", account)
        .unionByName(contracts.select("acct_prod_id", account))
        .where(isnotnull("acct_prod_id") & col("account").rlike("[^0]"))
        .distinct()
    )


@frees_scratch
def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each account to a group of accounts linked directly or transitively by shared contracts.

    Each account on a contract gets an edge to that contract's lowest account number, avoiding pairwise
    edges. Most contracts have a single account, so the graph covers only a small part of the portfolio.
    """
    warehouse = Warehouse(spark, folder)
    pairs = materialize(
        get_contract_account_pairs(
            warehouse.read(ENROLLMENTS), warehouse.read(CONTRACTS)
        )
    )
    min_accounts = materialize_unless_small(
        pairs.groupBy("acct_prod_id").agg(F.min("account").alias("lower"))
    )
    edges = (
        skew_join(pairs, min_accounts, "acct_prod_id")
        .where(col("account") != col("lower"))
        .select(col("account").alias("node"), "lower")
    )
    components = connected_components(materialize(edges)).withColumnRenamed(
        "node", "account"
    )

    # A contract belongs to exactly one component, so count it once, under its lowest account number.
    contract_counts = pairs.select("account", lit(0).alias("n")).unionByName(
        min_accounts.select(col("lower").alias("account"), lit(1).alias("n"))
    )
    accounts = materialize_unless_small(
        contract_counts.groupBy("account")
        .agg(F.sum("n").alias("n"))
        .join(components, "account", "left")
        .select("account", coalesce("lowest", "account").alias("group_account"), "n")
    )
    group_sizes = accounts.groupBy("group_account").agg(
        count("*").alias("n_accounts"), F.sum("n").alias("n_contracts")
    )
    return skew_join(accounts, group_sizes, "group_account").select(
        "account", *group_sizes.columns
    )
