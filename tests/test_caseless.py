"""Tests for the nightly cycle with matching that ignores case and trailing spaces."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import rtrim, upper

from loadcast.plain_sql import plain_sql
from loadcast.plans.ingest import ingest_enrollments
from loadcast.plans.nightly import caseless_nightly_cycle
from loadcast.plans.refresh import refresh_forecast
from loadcast.sources.caseless import CASE_INSENSITIVE_COLUMNS
from loadcast.sources.tables import (
    ACCOUNTS,
    SOURCE_TABLES,
    ENROLLMENTS,
    FORECAST,
    OFFERS,
)
from loadcast.sources.warehouse import Warehouse
from tests.books import (
    GREEN,
    GREEN_RENEWAL,
    MARKET,
    STANDARD,
    campaign,
    contract,
    enrollment,
    forecast_row,
    profile,
)
from tests.comparison import all_values, assert_same_rows, run_sql, values

TEXT_COLUMNS = CASE_INSENSITIVE_COLUMNS | {
    ENROLLMENTS: ("ldc", "campaign", "offer", "account"),
    FORECAST: ("offercode", "ldc", "product"),
}


def test_forecast_ignores_case_and_trailing_spaces(
    spark, awkward_books, books, as_if_large
):
    tables = {
        table: pq.read_table(Path(awkward_books, f"{table.name}.parquet")).to_pylist()
        for table in SOURCE_TABLES
    }
    # Ties on date_provisioned are broken by the raw string values, so deduplicate to avoid ties.
    tables[ENROLLMENTS] = {
        (row["acct_prod_id"], row["date_provisioned"]): row
        for row in tables[ENROLLMENTS]
    }.values()

    def write_transformed_tables(transform) -> str:
        def transform_row(row: dict, table) -> dict:
            return row | {
                name: transform(row[name])
                for name in TEXT_COLUMNS.get(table, ())
                if row[name] is not None
            }

        return books(
            **{
                table.name: [transform_row(row, table) for row in rows]
                for table, rows in tables.items()
            }
        )

    rng = random.Random(0)
    normalized_dir = write_transformed_tables(lambda text: text.upper().rstrip(" '"))
    randomized_dir = write_transformed_tables(
        lambda text: rng.choice([str.upper, str.lower])(text.rstrip(" '"))
        + rng.choice(["", "  "])
    )
    actual_df = caseless_nightly_cycle(spark, randomized_dir).drop("account")
    actual_df = actual_df.withColumns(
        {
            name: upper(rtrim(name))
            for name in (*TEXT_COLUMNS[FORECAST], "campaign_code")
        }
    )
    assert_same_rows(
        actual_df,
        run_sql(normalized_dir, plain_sql("ingest_then_refresh")).drop_columns(
            "account"
        ),
    )


def test_caseless_ingest_preserves_original_strings(spark, books, output):
    term_contracts = [
        contract(1, account="É1", enddate="2015-01-01"),
        contract(2, account="é1 ", enddate="2016-01-01", campaign_id=GREEN),
    ]
    feed = [
        enrollment(3, ldc="north ", account="é1", enddate="2050-01-01"),
        enrollment(4, account="b", campaign="std", offer="f12 "),
        enrollment(5, account="B ", campaign=" STD"),
        enrollment(6, ldc="NORTH\t"),
    ]
    folder = books(
        contracts=term_contracts,
        enrollments=feed,
        accounts=[{"acct_no": "É1"}, {"acct_no": "É1  "}, {"acct_no": "E1"}],
    )
    ingested_df = ingest_enrollments(spark, folder, output, caseless=True)
    assert values(ingested_df, "acct_prod_id", "ldc", "campaign", "campaign_id")[
        2:
    ] == [
        (3, "north ", "STD", GREEN_RENEWAL),
        (4, "NORTH", "std", STANDARD),
        (5, "NORTH", " STD", -1),
    ]
    assert all_values(Warehouse(spark, output).read(ACCOUNTS)) == [
        ("B ", 7),
        ("E1", None),
        ("É1", 7),
        ("É1  ", 7),
    ]


def test_lexicographically_smallest_offer_code_replaces_other_variants(
    spark, books, output
):
    folder = books(
        offers=[
            *MARKET["offers"],
            {"offercode": "brown_fixed", "ldc": "NORTH", "product": "VAR"},
        ],
        campaigns=[campaign(STANDARD, "Std ", "F12", "brown_fixed")],
        contracts=[contract(1, ldc="North")],
        usage_profile=profile(1, [7]),
        forecast=[
            forecast_row("Brown_Fixed ", 2016, 7),
            forecast_row("Brown_Fixed ", 2016, 8),
            forecast_row(" BROWN_FIXED", 2016, 8),
        ],
    )
    columns = ("offercode", "mo", "ldc", "campaign_code", "tot_usg")
    expected = [
        (" BROWN_FIXED", 8, None, "OLD", 1),
        ("BROWN_FIXED", 7, "NORTH", "Std ", 900),
    ]
    assert (
        values(refresh_forecast(spark, folder, output, caseless=True), *columns)
        == expected
    )
    assert values(
        Warehouse(spark, output).read(OFFERS).where("reprice = 1"), "offercode"
    ) == [("BROWN_FIXED",)]
    with_stale_df = refresh_forecast(
        spark, folder, caseless=True, keep_stale_months=True
    )
    assert values(with_stale_df, *columns) == [
        *expected,
        ("Brown_Fixed ", 8, None, "OLD", 1),
    ]
