"""A warehouse view that emulates a database collation ignoring case and trailing spaces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, rtrim, struct

from loadcast.sources.tables import (
    CAMPAIGNS,
    CONTRACTS,
    HEDGE_RATIOS,
    OFFERS,
    PLC_FACTORS,
    PRODUCTS,
    UTILITIES,
    VARIABLE_CURVE,
    Table,
)
from loadcast.sources.warehouse import Warehouse

# String columns that the jobs use as join or grouping keys, by table.
CASE_INSENSITIVE_COLUMNS = {
    UTILITIES: ("ldc", "state", "load_zone", "rto"),
    OFFERS: ("offercode", "ldc", "product"),
    PRODUCTS: ("rto", "product"),
    HEDGE_RATIOS: ("state",),
    VARIABLE_CURVE: ("state",),
    PLC_FACTORS: ("load_zone",),
    CAMPAIGNS: ("campaign", "offer", "zone", "offercode"),
    CONTRACTS: ("ldc", "campaign", "offer", "account"),
}


class CaseInsensitiveWarehouse(Warehouse):
    """A view that normalizes string keys for matching. Normalized values are never published."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.folder, warehouse.version.number)
        self._stored = warehouse

    def match_key(self, column: Column | str) -> Column:
        """Normalize a string column by lowercasing it and trimming trailing spaces."""
        return lower(rtrim(column))

    def read(self, table: Table) -> DataFrame:
        """Read the deduplicated table with its case-insensitive columns normalized."""
        normalized_cols = {
            name: self.match_key(name)
            for name in CASE_INSENSITIVE_COLUMNS.get(table, ())
        }
        return self.read_as_spelled(table).withColumns(normalized_cols)

    def read_as_spelled(self, table: Table) -> DataFrame:
        """Read the original values, deduplicated by normalized key. Keep the row whose original key sorts first."""
        df = self._stored.read(table)
        caseless_cols = CASE_INSENSITIVE_COLUMNS.get(table, ())
        if not set(table.key) & set(caseless_cols):
            return df
        dedup_keys = [
            self.match_key(name) if name in caseless_cols else name
            for name in table.key
        ]
        sortable_row = struct(
            *table.key, *(name for name in table.columns if name not in table.key)
        )
        return (
            df.groupBy(dedup_keys)
            .agg(F.min(sortable_row).alias("row"))
            .select("row.*")
            .select(table.columns)
        )
