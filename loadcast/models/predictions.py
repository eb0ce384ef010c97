"""Predict early drops and annual usage from features known when a contract is signed.

All features are categorical. Contracts with identical features are aggregated into one weighted
row before fitting, so training iterates over feature combinations instead of all contracts. Feature
hashing avoids building a vocabulary, and null or unseen values contribute nothing to a prediction.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    datediff,
    expm1,
    isnotnull,
    isnull,
    lit,
    log1p,
    signum,
    substring_index,
    to_date,
    trim,
    upper,
    when,
)

from loadcast.functions.months import MONTHS_OF_YEAR
from loadcast.functions.terms import drops_early
from loadcast.functions.values import first_matching_name, timestamp_ntz_literal
from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.sources.scratch import materialize
from loadcast.sources.tables import CONTRACTS, USAGE_PROFILE
from loadcast.sources.warehouse import Warehouse
from loadcast.usage.profiles import is_valid_month, month_mask

EARLY_DROP_DAYS = 180
DEFAULT_TRAINING_END = datetime(2015, 1, 1)
TEST_FOLDS = 5

_N_HASHED_FEATURES = 1 << 12

# L2 penalties, divided by the contract count so they stabilize small training sets and barely affect large ones.
_DROP_PENALTY = 5.0
_USAGE_PENALTY = 1.0


def predict_early_drop(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Predict the probability of a drop within 180 days for contracts starting on or after ``training_end``.

    Fits a logistic regression on utility, sales channel, rate and auto-renewal, using contracts that
    started earlier. ``dropped`` is the observed label, or null if the 180 days have not yet elapsed.
    """
    is_labelled = to_date("startdate") <= lit(
        run_time.date() - timedelta(days=EARLY_DROP_DAYS)
    )
    is_early_drop = drops_early() & (
        datediff("dropdate", "startdate") <= EARLY_DROP_DAYS
    )
    features = {
        "ldc": col("ldc"),
        "channel": upper(trim(substring_index("campaign", "-", 1))),
        "rate_code": col("rate_code"),
        "auto_renew": col("auto_renew").cast("string"),
    }
    contracts = (
        Warehouse(spark, folder)
        .read(CONTRACTS)
        .withColumns(
            {
                **features,
                "dropped": when(
                    is_labelled, is_early_drop.eqNullSafe(True).cast("int")
                ),
            }
        )
    )
    is_training = col("startdate") < timestamp_ntz_literal(training_end)
    train_df = materialize(
        contracts.where(is_training & is_labelled).groupBy(*features, "dropped").count()
    )
    label_counts = dict(train_df.groupBy("dropped").agg(F.sum("count")).collect())
    n_contracts = sum(label_counts.values())

    scored = _with_feature_vector(contracts.where(~is_training), features)
    if len(label_counts) < 2:
        # A classifier needs two classes, so fall back to the Laplace-smoothed drop rate.
        probability = lit((label_counts.get(1, 0) + 1) / (n_contracts + 2))
    else:
        estimator = LogisticRegression(
            labelCol="dropped",
            weightCol="count",
            regParam=_DROP_PENALTY / n_contracts,
            standardization=False,
            tol=1e-4,
        )
        scored = estimator.fit(_with_feature_vector(train_df, features)).transform(
            scored
        )
        probability = vector_to_array(col("probability"))[1]
    return scored.select(
        "acct_prod_id", "dropped", probability.alias("drop_probability")
    )


def compute_actual_annual_usage(usage_profile: DataFrame) -> DataFrame:
    """Return ``actual_kwh`` for each ``row_id`` with exactly one reading for each of the twelve months."""
    n_months = len(MONTHS_OF_YEAR)
    is_complete = (
        (count("*") == n_months)
        & (count("kwh") == n_months)
        & (bit_count(month_mask()) == n_months)
    )
    return (
        usage_profile.where(is_valid_month())
        .groupBy("row_id")
        .agg(when(is_complete, F.sum("kwh")).alias("actual_kwh"))
        .where(isnotnull("actual_kwh"))
    )


def predict_annual_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each contract's typical annual usage from its utility, rate and load class.

    The effects are roughly multiplicative and usage is right-skewed, so the target is log-transformed.
    A signed log handles homes that are net exporters. Every fifth contract with a complete profile
    is held out as ``test``, and the remaining complete profiles are used for training.
    """
    warehouse = Warehouse(spark, folder)
    features = ("ldc", "rate_code", "load_profile")
    split = first_matching_name(
        {
            "unlabelled": isnull("actual_kwh"),
            "test": col("acct_prod_id") % TEST_FOLDS == 0,
        },
        "train",
    )
    contracts = materialize(
        warehouse.read(CONTRACTS)
        .join(
            compute_actual_annual_usage(warehouse.read(USAGE_PROFILE)), "row_id", "left"
        )
        .select("acct_prod_id", split.alias("split_name"), "actual_kwh", *features)
    )
    train_df = materialize(
        contracts.where(col("split_name") == "train")
        .groupBy(*features)
        .agg(
            avg(_signed_log(col("actual_kwh"))).alias("log_kwh"),
            count("*").alias("count"),
        )
    )
    n_contracts, min_label, max_label = train_df.agg(
        F.sum("count"), F.min("log_kwh"), F.max("log_kwh")
    ).first()

    scored = _with_feature_vector(contracts, features)
    if min_label == max_label:
        # The label is constant or the training set is empty.
        prediction = _signed_exp(lit(min_label or 0.0))
    else:
        estimator = LinearRegression(
            labelCol="log_kwh",
            weightCol="count",
            regParam=_USAGE_PENALTY / n_contracts,
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        )
        scored = estimator.fit(_with_feature_vector(train_df, features)).transform(
            scored
        )
        prediction = _signed_exp(col("prediction"))
    return scored.select(
        "acct_prod_id", "split_name", "actual_kwh", prediction.alias("predicted_kwh")
    )


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _signed_exp(value: Column) -> Column:
    return signum(value) * expm1(F.abs(value))


def _with_feature_vector(df: DataFrame, features: Iterable[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_N_HASHED_FEATURES
    ).transform(df)
