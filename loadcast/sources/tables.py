"""Schemas and keys of the supplier's warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: its name, Spark DDL schema and upsert key."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    bucketed_by: tuple[str, ...] = ()

    @property
    def bucket_columns(self) -> tuple[str, ...]:
        """The columns to hash when the table is bucketed. Defaults to the first key column."""
        return self.bucketed_by or self.key[:1]

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select this table's columns from ``df``, cast to their declared types, followed by ``extra_cols``."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            ),
            *extra_cols,
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return spark.range(0).selectExpr(*null_exprs).where("false")


# Maps each forecast measure to the usage profile column that it is summed from.
MEASURES = {
    "tot_usg": "kwh",
    "on_pk_usg": "on_kwh",
    "off_pk_usg": "off_kwh",
    "pk_demand": "peak_demand",
    "net_plc": "net_plc",
    "cap_plc": "cap_plc",
}
_MEASURE_COLUMNS = ", ".join(f"{measure} double" for measure in MEASURES)

ENROLLMENTS = Table(
    "enrollments",
    """acct_prod_id bigint, ldc string, account string, campaign string, offer string, muni_agg string,
    startdate timestamp_ntz, enddate timestamp_ntz, dropdate timestamp_ntz,
    date_provisioned timestamp_ntz, complete int""",
)
CONTRACTS = Table(
    "contracts",
    """row_id bigint, acct_prod_id bigint, ldc string, campaign_id bigint, campaign string, offer string,
    account string, startdate timestamp_ntz, enddate timestamp_ntz, dropdate timestamp_ntz,
    auto_renew int, muni_agg string, muni_agg_hold int,
    hu_id bigint, rate_code string, load_profile string, hu_date timestamp_ntz,
    date_provisioned timestamp_ntz, date_added timestamp_ntz, date_modified timestamp_ntz,
    date_dropped timestamp_ntz, is_current int, recalc int, term int, hrr_id bigint""",
    key=("acct_prod_id",),
)
USAGE_PROFILE = Table(
    "usage_profile",
    """row_id bigint, mo int, kwh double, on_kwh double, off_kwh double, peak_demand double,
    net_plc double, cap_plc double, s_pr double, e_pr double""",
)
ACCOUNTS = Table("accounts", "acct_no string, ldc_id bigint", key=("acct_no",))
CAMPAIGNS = Table(
    "campaigns",
    "campaign_id bigint, campaign string, offer string, zone string, offercode string, muni_agg_hold int",
    key=("campaign_id",),
)
OFFERS = Table(
    "offers",
    """offercode string, deal_id bigint, ldc string, product string, green_perc double, reprice int,
    date_modified timestamp_ntz""",
    key=("offercode",),
)
UTILITIES = Table(
    "utilities",
    "ldc string, state string, load_zone string, rto string, ldc_id bigint",
    key=("ldc",),
)
PRODUCTS = Table(
    "products", "rto string, product string, e_type int", key=("rto", "product")
)
HEDGE_RATIOS = Table(
    "hedge_ratios",
    "hrr_id bigint, state string, term int, version_date date, scale double",
    key=("hrr_id", "state", "term"),
)
VARIABLE_CURVE = Table(
    "variable_curve", "state string, period int, scale double", key=("state", "period")
)
PLC_FACTORS = Table(
    "plc_factors",
    "load_zone string, eff_period int, net_factor double, cap_factor double",
    key=("load_zone", "eff_period"),
)
FORECAST = Table(
    "forecast",
    f"""deal_id bigint, offercode string, ldc string, account string, acct_name string, rate_code string,
    product string, startdate date, enddate date, load_factor double, yr int, mo int, period int,
    {_MEASURE_COLUMNS}, dropdate date, campaign_code string""",
    key=("offercode", "yr", "mo"),
)
FORECAST_HISTORY = Table(
    "forecast_history",
    f"snapshot_name string, {FORECAST.schema}",
    key=("snapshot_name", *FORECAST.key),
)

SOURCE_TABLES = (
    ENROLLMENTS,
    CONTRACTS,
    USAGE_PROFILE,
    ACCOUNTS,
    CAMPAIGNS,
    OFFERS,
    UTILITIES,
    PRODUCTS,
    HEDGE_RATIOS,
    VARIABLE_CURVE,
    PLC_FACTORS,
    FORECAST,
    FORECAST_HISTORY,
)

# Rebuilt by every forecast run.
CONTRACT_MONTHS = Table(
    "contract_months",
    f"acct_prod_id bigint, offercode string, yr int, mo int, {_MEASURE_COLUMNS}, hedge_scale double",
    key=("acct_prod_id", "yr", "mo"),
)
OFFER_MONTHS = Table(
    "offer_months",
    f"""offercode string, ldc string, account string, acct_name string, rate_code string, product string,
    startdate date, enddate date, yr int, mo int, {_MEASURE_COLUMNS}, dropdate date, campaign_code string""",
    key=("offercode", "yr", "mo"),
)
REPLACED_OFFERS = Table(
    "replaced_offers", "offercode string, dropdate date", key=("offercode",)
)
