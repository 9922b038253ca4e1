"""Schemas and raw table names for the eight source file types."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Every raw row carries its load date and source line number. Deduplication keeps the last row in this order.
LOAD_ORDER = ("load_date", "line_no")


@dataclass(frozen=True)
class Source:
    """A source file definition. ``columns`` maps column names to data types; the first column is the primary key."""

    name: str
    table: str
    columns: Mapping[str, str]
    header_prefix: str | None = None

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))

    @property
    def reduced_table(self) -> str:
        """The name of the deduplicated table, which holds the latest row for each key."""
        return self.table.replace("src_", "current_", 1)

    @property
    def headers(self) -> list[str]:
        """The expected header names: the column names, or ``header_prefix`` plus each column's 1-based position."""
        if self.header_prefix is None:
            return list(self.columns)
        return [
            f"{self.header_prefix}{position}"
            for position in range(1, len(self.columns) + 1)
        ]

    @property
    def schema(self) -> str:
        """The raw table schema as a DDL string."""
        columns_ddl = ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )
        return f"{columns_ddl}, load_date date, line_no bigint"


SOURCES = (
    Source(
        "account",
        "src_accounts",
        {
            "account_id": "string",
            "district_id": "bigint",
            "frequency": "string",
            "date": "string",
        },
    ),
    Source(
        "card",
        "src_cards",
        {
            "card_id": "bigint",
            "disp_id": "bigint",
            "type": "string",
            "issued": "string",
        },
    ),
    Source(
        "client",
        "src_clients",
        {"client_id": "bigint", "birth_number": "string", "district_id": "bigint"},
    ),
    Source(
        "disp",
        "src_disposition",
        {
            "disp_id": "bigint",
            "client_id": "bigint",
            "account_id": "string",
            "type": "string",
        },
    ),
    Source(
        "district",
        "src_demographic_district",
        {
            "district_id": "bigint",
            "district_name": "string",
            "region": "string",
            "num_inhabitants": "bigint",
            "num_municipalities_less_499": "bigint",
            "num_municipalities_500_1999": "bigint",
            "num_municipalities_2000_9999": "bigint",
            "num_municipalities_gt_10000": "bigint",
            "num_cities": "bigint",
            "urban_ratio": "double",
            "average_salary": "double",
            "unemployment_rate_95": "double",
            "unemployment_rate_96": "double",
            "entrepreneurs_per_1000": "bigint",
            "num_crimes_95": "bigint",
            "num_crimes_96": "bigint",
        },
        header_prefix="A",
    ),
    Source(
        "loan",
        "src_loans",
        {
            "loan_id": "bigint",
            "account_id": "string",
            "date": "string",
            "amount": "double",
            "duration": "bigint",
            "payments": "double",
            "status": "string",
        },
    ),
    Source(
        "order",
        "src_permanent_orders",
        {
            "order_id": "bigint",
            "account_id": "string",
            "bank_to": "string",
            "account_to": "string",
            "amount": "double",
            "k_symbol": "string",
        },
    ),
    Source(
        "trans",
        "src_transactions",
        {
            "trans_id": "bigint",
            "account_id": "string",
            "date": "string",
            "type": "string",
            "operation": "string",
            "amount": "double",
            "balance": "double",
            "k_symbol": "string",
            "bank": "string",
            "account": "string",
        },
    ),
)
BY_NAME = {source.name: source for source in SOURCES}
BY_TABLE = {source.table: source for source in SOURCES}
