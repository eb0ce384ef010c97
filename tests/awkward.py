"""Randomly generated test warehouses with a high density of edge cases.

Values are drawn from small sets, so ties, duplicates, nulls, dangling foreign keys and timestamps
a microsecond either side of a boundary often occur together. Only table keys and columns that are
never null in the stored tables are kept valid. Amounts are binary fractions, so floating-point
sums are exact in any order and comparisons between them are deterministic.
"""

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

from loadcast.rules import DEFAULT_RUN_TIME, NEVER_DATE, OPEN_ENDED
from loadcast.sources.tables import MEASURES
from tests.books import Row, write_warehouse

MICROSECOND = timedelta(microseconds=1)
DAYS = (
    "2011-08-31 2012-07-01 2014-12-31 2015-06-01 2015-08-31 2015-11-01 2015-12-30 2016-01-31 2016-02-29 "
    "2016-03-13 2016-04-01 2016-05-31 2016-06-01 2016-06-02 2016-06-08 2016-06-27 2016-06-28 2016-07-01"
)
LATER_DAYS = "2016-07-31 2016-11-30 2016-12-01 2017-01-15 2017-05-31 2017-06-01 2020-12-31 2021-01-01"
OFFSETS = [timedelta()] * 5 + [
    MICROSECOND,
    -MICROSECOND,
    timedelta(hours=2, minutes=30),
    timedelta(hours=18, minutes=30),
]

UTILITIES = [
    {"ldc": "A", "state": "S1", "load_zone": "Z1", "rto": "R1", "ldc_id": 3},
    {"ldc": "B", "state": "S2", "load_zone": "Z1", "rto": "R2", "ldc_id": 2},
    {"ldc": "C", "state": "S1", "load_zone": "Z2", "rto": "R1", "ldc_id": None},
    {"ldc": "D", "state": None, "load_zone": "Z2", "rto": "R1", "ldc_id": 3},
    {"ldc": "", "state": "S3", "load_zone": None, "rto": None, "ldc_id": 0},
]
LDCS = ["A", "A", "A", "A", "B", "B", "C", "D", "", "a", "A "]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_ACCOUNTS = [
    None,
    "",
    "'",
    " ' ",
    "000",
    "'000",
    "01",
    "'01",
    "0'1'",
    " 01",
    "01 ",
    "’01",
    "Ａ",
    "\U0001f3e0",
]
CAMPAIGN_NAMES = ["WEB-1", "WEB-1", "DOOR-2", "FPAI-V", "web-1", "", None]
OFFER_NAMES = ["F12", "F12", "FPAI-V", "", None]
TOWNS = [None, None, "None", "", ' Côte, "la" \\\r\n', "a\rb", "#\\N\t", '"']
PRODUCTS = ["FIX", "FIX", "FIX", "VAR", "VAR", "MIXED", "UNTYPED", "UNKNOWN", None]
SNAPSHOTS = [
    "forecast_snapshot_20160229235959",
    "forecast_snapshot_20160301000000",
    "forecast_snapshot_20160531120000",
    "forecast_snapshot_20160531120001",
    "forecast_snapshot_20160627183000",
    "forecast_snapshot_20151301000000",
    "forecast_snapshot_20160601000000\n",
    "forecast_snapshot_201601",
    "forecast_snapshot_201600_copy",
    "forecast_snapshot_２０１６０１01000000",
    "Forecast_snapshot_20150101000000",
    "old/forecast_snapshot_20150101000000",
    "",
]


def write_edge_case_warehouse(folder: Path, seed: int, n_contracts: int = 240) -> str:
    """Write all source tables to ``folder``. The data is deterministic for a given seed."""
    rng = _RowGenerator(seed, n_contracts)
    return write_warehouse(
        folder,
        utilities=UTILITIES,
        products=[
            {"rto": rto, "product": name, "e_type": e_type}
            for rto, mixed_type in (("R1", 5), ("R2", 0))
            for name, e_type in (
                ("FIX", 1),
                ("VAR", 5),
                ("MIXED", mixed_type),
                ("UNTYPED", None),
            )
        ],
        hedge_ratios=[
            rng.ratio(*key)
            for key in rng.most(product((1, 2, 3, 4), ("S1", "S2"), (0, 6, 12)))
        ],
        variable_curve=[
            {"state": state, "period": period, "scale": rng.share()}
            for state, period in rng.most(product(("S1", "S2"), range(-2, 9)))
        ],
        campaigns=[
            rng.campaign(campaign_id) for campaign_id in rng.most(range(-1, 24))
        ],
        offers=[rng.offer(code) for code in rng.offercodes[:-2]],
        accounts=[
            {"acct_no": acct_no, "ldc_id": rng.choice([None, 2, 3, 9])}
            for acct_no in rng.most(
                acct_no for acct_no in rng.accounts if acct_no is not None
            )
        ],
        contracts=[
            rng.contract(*ids)
            for ids in zip(rng.row_ids, rng.contract_ids[:n_contracts], strict=True)
        ],
        enrollments=rng.with_repeats(
            [rng.enrollment() for _ in range(3 * n_contracts)]
        ),
        usage_profile=rng.with_repeats(rng.profiles()),
        forecast=rng.forecast(),
        forecast_history=[
            {"snapshot_name": name, **row}
            for name in rng.most(SNAPSHOTS)
            for row in rng.forecast()
        ],
        plc_factors=[
            {
                "load_zone": zone,
                "eff_period": period,
                "net_factor": rng.share(),
                "cap_factor": rng.share(),
            }
            for zone, period in rng.most(
                product(
                    ("Z1", "Z2", "z1"), (201201, 201500, 201512, 201513, 201606, 202012)
                )
            )
        ],
    )


class _RowGenerator(random.Random):
    def __init__(self, seed: int, n_contracts: int):
        super().__init__(seed)
        self.row_ids = self.sample(range(-2, 2 * n_contracts), n_contracts)
        self.contract_ids = [
            -(2**63),
            2**63 - 1,
            *range(-3, n_contracts + n_contracts // 3),
        ]
        self.shuffle(self.contract_ids)
        self.accounts = EDGE_CASE_ACCOUNTS + [
            f"N{number}" for number in range(n_contracts // 6)
        ]
        self.offercodes = ["", *(f"O{number}" for number in range(16)), "UNKNOWN", None]

    def most(self, values) -> list:
        return [value for value in values if self.random() < 0.8]

    def with_repeats(self, rows: list[Row]) -> list[Row]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 40
        self.shuffle(with_duplicates)
        return with_duplicates

    def hot(self, values: list):
        return values[-1] if self.random() < 1 / 3 else self.choice(values)

    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def moment(self, days: str = DAYS) -> datetime | None:
        return self.maybe(
            datetime.fromisoformat(self.choice(days.split())) + self.choice(OFFSETS)
        )

    def share(self) -> float | None:
        return self.choice([None, 0.0, 0.25, 0.5, 0.75, 0.875, 1.0, 1.25])

    def amount(self) -> float | None:
        return self.choice(
            [None, 0.0, -2.0, 0.5, 1.0, 1.0, 1.5, 2.0, 2.0, 2.5, 3.0, 4.0, 512.0]
        )

    def dates(self) -> Row:
        start = self.moment(self.choice([DAYS] * 7 + [LATER_DAYS]))
        end = self.choice(
            [
                self.moment(),
                self.moment(),
                self.moment(LATER_DAYS),
                OPEN_ENDED + self.choice(OFFSETS),
            ]
        )
        drop = self.choice(
            [
                NEVER_DATE,
                NEVER_DATE,
                NEVER_DATE + self.choice(OFFSETS),
                self.moment(),
                self.moment(LATER_DAYS),
            ]
        )
        return {"startdate": start, "enddate": end, "dropdate": drop}

    def ratio(self, hrr_id: int, state: str, term: int) -> Row:
        version_date = self.choice(
            [None, "2015-06-01", "2016-06-01", "2016-06-02", "2017-01-01"]
        )
        return {
            "hrr_id": hrr_id,
            "state": state,
            "term": term,
            "version_date": version_date,
            "scale": self.share(),
        }

    def campaign(self, campaign_id: int) -> Row:
        name = self.choice(CAMPAIGN_NAMES)
        return {
            "campaign_id": campaign_id,
            "campaign": name,
            "offer": name if name == "FPAI-V" else self.choice(OFFER_NAMES),
            "zone": self.choice(["Z1", "Z1", "Z2", None]),
            "offercode": self.choice(self.offercodes),
            "muni_agg_hold": self.choice([0] * 9 + [1, 2, None]),
        }

    def offer(self, offercode: str) -> Row:
        return {
            "offercode": offercode,
            "deal_id": self.maybe(self.randrange(99)),
            "ldc": self.maybe(self.choice(LDCS[:-1])),
            "product": self.choice(PRODUCTS),
            "green_perc": self.choice([0.0, 0.0, 0.0, 25.0, 100.0, 100.0, -50.0, None]),
            "reprice": self.choice([0, 1, None]),
            "date_modified": self.moment(),
        }

    def contract(self, row_id: int, acct_prod_id: int) -> Row:
        return {
            "row_id": row_id,
            "acct_prod_id": acct_prod_id,
            "ldc": self.choice(LDCS),
            "campaign_id": self.choice([-1, -1, *range(25)]),
            "campaign": self.choice(CAMPAIGN_NAMES),
            "offer": self.choice(OFFER_NAMES[:-1]),
            "account": self.hot(self.accounts),
            **self.dates(),
            "auto_renew": self.choice([0] * 6 + [1, 1, 1, 2]),
            "muni_agg": self.choice(TOWNS[2:]),
            "muni_agg_hold": self.choice([0, 1]),
            "hu_id": self.maybe(row_id),
            "rate_code": self.choice(["RS", "RS", "", None]),
            "load_profile": self.choice(["HEAT", "COOL", None]),
            "hu_date": self.moment(),
            "date_provisioned": self.moment(),
            "date_added": datetime.fromisoformat(DAYS.split()[row_id % 16])
            + OFFSETS[row_id % 7],
            "date_modified": DEFAULT_RUN_TIME - timedelta(days=8),
            "date_dropped": NEVER_DATE - MICROSECOND,
            "is_current": self.choice([0, 1]),
            "recalc": self.choice([0] * 7 + [1, 2]),
            "term": self.choice([None, 0, 6, 12, 12, -3]),
            "hrr_id": self.choice([None, 1, 2, 3, 4, 5]),
        }

    def enrollment(self) -> Row:
        acct_prod_id = self.hot(self.contract_ids)
        return {
            "acct_prod_id": self.maybe(acct_prod_id),
            "ldc": self.maybe(self.choice(LDCS)),
            "account": self.choice([self.hot(self.accounts), f"F{acct_prod_id // 2}"]),
            "campaign": self.choice(CAMPAIGN_NAMES),
            "offer": self.choice(OFFER_NAMES),
            "muni_agg": self.choice(TOWNS),
            **self.dates(),
            "date_provisioned": self.choice([self.moment(), datetime(2016, 6, 1)]),
            "complete": self.choice([0, 0, 0, 1, 1, 2, None]),
        }

    def profiles(self) -> list[Row]:
        profile_row_ids = [
            None,
            *self.most(self.row_ids),
            *range(max(self.row_ids) + 1, max(self.row_ids) + 30),
        ]
        return [
            {
                "row_id": row_id,
                "mo": mo,
                **{name: self.amount() for name in MEASURES.values()},
                "s_pr": self.share(),
                "e_pr": self.share(),
            }
            for row_id in profile_row_ids
            + self.row_ids[:1] * (len(profile_row_ids) // 2)
            for mo in self.choice(
                [range(1, 13), range(1, 13), self.most(range(14)), [None, 6, 33, -1]]
            )
        ]

    def forecast(self) -> list[Row]:
        months = [(2016, 1), (2016, 5), (2016, 6), (2016, 7), (2017, 2), (2021, 1)]
        return [
            {
                "offercode": offercode,
                "yr": yr,
                "mo": mo,
                "ldc": self.maybe(self.choice(LDCS)),
                "product": self.choice(PRODUCTS),
                "period": self.choice([None, 0]),
                "dropdate": self.choice([None, "2020-12-31"]),
                "campaign_code": self.choice([None, "OLD"]),
                **{name: self.amount() for name in MEASURES},
            }
            for offercode in self.most(self.offercodes[:-1])
            for yr, mo in self.most(months)
        ]
