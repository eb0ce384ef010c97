"""Helpers for building small test warehouses from row factories with overridable defaults."""

import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadcast.sources.tables import SOURCE_TABLES, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}

Row = Mapping[str, object]


def to_arrow(table: Table, rows: Iterable[Row]) -> pa.Table:
    """Convert rows to Arrow using the table's schema. Dates may be ISO strings, and omitted columns are null."""
    rows = list(rows)
    assert all(
        set(row) <= set(table.columns) for row in rows
    ), f"unknown column for {table.name}"

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        parse = PARSERS.get(dtype, str)
        return pa.array(
            [parse(value) if isinstance(value, str) else value for value in values],
            ARROW_TYPES[dtype],
        )

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in table.types.items()}
    )


def write_table(path: Path, table: Table, rows: Iterable[Row]) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table, rows), path)


def overwrite_in_place(path: Path, table: Table, rows: Iterable[Row]) -> None:
    """Overwrite a file in a table's folder, changing only its contents and modification time."""
    original_stat = path.stat()
    write_table(path, table, rows)
    assert path.stat().st_size == original_stat.st_size
    os.utime(path, (original_stat.st_atime, original_stat.st_mtime + 1))


def write_warehouse(folder: Path, **rows_by_table: Iterable[Row]) -> str:
    """Write all source tables. Unspecified tables use the single-utility ``MARKET`` defaults or are empty."""
    assert set(rows_by_table) <= {table.name for table in SOURCE_TABLES}
    for table in SOURCE_TABLES:
        write_table(
            folder / f"{table.name}.parquet",
            table,
            (MARKET | rows_by_table).get(table.name, []),
        )
    return str(folder)


def enrollment(acct_prod_id: int | None, **values: object) -> Row:
    """Build a pending one-year enrollment."""
    return {
        "acct_prod_id": acct_prod_id,
        "ldc": "NORTH",
        "account": f"A{acct_prod_id}",
        "campaign": "STD",
        "offer": "F12",
        "startdate": "2016-07-01",
        "enddate": "2017-07-01",
        "dropdate": "2099-12-31",
        "date_provisioned": "2016-06-10",
        "complete": 0,
        **values,
    }


def contract(number: int, **values: object) -> Row:
    """Build an active, fixed-price, brown-power contract flagged for recalculation, with ``number`` as both IDs."""
    return {
        "row_id": number,
        "acct_prod_id": number,
        "ldc": "NORTH",
        "campaign_id": STANDARD,
        "campaign": "STD",
        "offer": "F12",
        "account": f"A{number}",
        "startdate": "2016-05-16",
        "enddate": "2016-09-10",
        "dropdate": "2099-12-31",
        "auto_renew": 0,
        "muni_agg": "None",
        "muni_agg_hold": 0,
        "rate_code": "RS",
        "date_added": "2016-05-01",
        "date_modified": "2016-05-01",
        "date_dropped": "2099-12-31",
        "is_current": 1,
        "recalc": 1,
        "term": 12,
        "hrr_id": 10,
        **values,
    }


def profile(
    row_id: int, months: Iterable[int] = range(1, 13), **values: object
) -> list[Row]:
    """Build one meter's profile: 1,000 kWh a month, prorated by 0.5 in the first month and 0.25 in the last."""
    defaults = {
        "kwh": 1000.0,
        "on_kwh": 600.0,
        "off_kwh": 400.0,
        "peak_demand": 2.0,
        "net_plc": 3.0,
        "cap_plc": 4.0,
    }
    return [
        {"row_id": row_id, "mo": mo, **defaults, "s_pr": 0.5, "e_pr": 0.25, **values}
        for mo in months
    ]


def campaign(
    campaign_id: int,
    name: str | None,
    offer: str | None,
    offercode: str | None,
    **values: object,
) -> Row:
    """Build an active campaign in the default market's zone."""
    identifiers = {
        "campaign_id": campaign_id,
        "campaign": name,
        "offer": offer,
        "offercode": offercode,
    }
    return {**identifiers, "zone": "Z1", "muni_agg_hold": 0, **values}


def forecast_row(offercode: str, yr: int, mo: int, **values: object) -> Row:
    """Build a forecast row as published by a previous run."""
    return {
        "offercode": offercode,
        "yr": yr,
        "mo": mo,
        "tot_usg": 1.0,
        "campaign_code": "OLD",
        **values,
    }


STANDARD = 1
GREEN = 2
RENEWAL = 3
GREEN_RENEWAL = 4
HELD = 5

MARKET: dict[str, list[Row]] = {
    "utilities": [
        {"ldc": "NORTH", "state": "S1", "load_zone": "Z1", "rto": "R1", "ldc_id": 7}
    ],
    "products": [
        {"rto": "R1", "product": "FIXED", "e_type": 1},
        {"rto": "R1", "product": "VAR", "e_type": 5},
    ],
    "campaigns": [
        campaign(STANDARD, "STD", "F12", "BROWN_FIXED"),
        campaign(GREEN, "ECO", "G12", "GREEN_FIXED"),
        campaign(RENEWAL, "FPAI-V", "FPAI-V", "BROWN_VAR"),
        campaign(GREEN_RENEWAL, "ECO-V", "GV", "GREEN_VAR"),
        campaign(HELD, "TOWN", "T24", "BROWN_FIXED", muni_agg_hold=1),
    ],
    "offers": [
        {
            "offercode": f"{colour}_{product}",
            "deal_id": 70,
            "ldc": "NORTH",
            "product": product,
            "green_perc": percent,
        }
        for colour, percent in (("BROWN", 0.0), ("GREEN", 100.0))
        for product in ("FIXED", "VAR")
    ],
    "hedge_ratios": [
        {
            "hrr_id": 10,
            "state": "S1",
            "term": 12,
            "version_date": "2016-01-01",
            "scale": 0.9,
        },
        {
            "hrr_id": 11,
            "state": "S1",
            "term": 12,
            "version_date": "2016-06-01",
            "scale": 0.8,
        },
    ],
    "variable_curve": [
        {
            "state": "S1",
            "period": period,
            "scale": 0.5 if period == -1 else (16 - period) / 16,
        }
        for period in range(-1, 7)
    ],
}
