"""Staging models: the current raw rows with columns renamed for reporting, codes decoded and dates parsed.

Dates are parsed using the session's ``DateRule``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.birth_numbers import birth_date, birth_sex
from ledgerhouse.functions.codes import (
    UNKNOWN,
    LoanStatus,
    Operation,
    Purpose,
    StatementFrequency,
    TransactionType,
    recode,
)
from ledgerhouse.functions.columns import ColumnOrName, alias_columns, built_once
from ledgerhouse.functions.dates import DateRule
from ledgerhouse.sources.schemas import LOAD_ORDER
from ledgerhouse.sources.warehouse import RawTables, Warehouse

# Municipality size classes, mapping each reporting column name to its raw column.
MUNICIPALITY_CLASSES = {
    "number_of_municipalities_fewer_than_499_inhabitants": "num_municipalities_less_499",
    "number_of_municipalities_between_500_and_1999_inhabitants": "num_municipalities_500_1999",
    "number_of_municipalities_between_2000_and_9999_inhabitants": "num_municipalities_2000_9999",
    "number_of_municipalities_greater_than_10000_inhabitants": "num_municipalities_gt_10000",
}

ColumnMapping = dict[str, ColumnOrName]


def _account_columns(dates: DateRule) -> ColumnMapping:
    return {
        "account_id": "account_id",
        "district_id": "district_id",
        "statement_issue_frequency": recode(
            "frequency", StatementFrequency.labels(), UNKNOWN
        ),
        "date_created": dates.read("date"),
    }


def _client_columns(dates: DateRule) -> ColumnMapping:
    return {
        "client_id": "client_id",
        "district_id": "district_id",
        "sex": birth_sex("birth_number"),
        "date_of_birth": birth_date("birth_number", dates.century),
    }


def _credit_card_columns(dates: DateRule) -> ColumnMapping:
    return {
        "credit_card_id": "card_id",
        "disposition_id": "disp_id",
        "credit_card_type": "type",
        "date_of_issue": dates.read("issued"),
    }


def _demographic_district_columns(dates: DateRule) -> ColumnMapping:
    """Map district columns. The misspelled ``ratio_of_enterpreneurs`` is kept because it is a published name."""
    return {
        "district_id": "district_id",
        "district_name": "district_name",
        "region": "region",
        "number_of_inhabitants": "num_inhabitants",
        **MUNICIPALITY_CLASSES,
        "number_of_cities": "num_cities",
        "urban_ratio": "urban_ratio",
        "average_salary": "average_salary",
        "unemployment_rate_in_95": "unemployment_rate_95",
        "unemployment_rate_in_96": "unemployment_rate_96",
        "ratio_of_enterpreneurs": F.col("entrepreneurs_per_1000") / 1000,
        "number_of_committed_crimes_in_95": "num_crimes_95",
        "number_of_committed_crimes_in_96": "num_crimes_96",
    }


def _disposition_columns(dates: DateRule) -> ColumnMapping:
    return {
        "disposition_id": "disp_id",
        "client_id": "client_id",
        "account_id": "account_id",
        "type": "type",
    }


def _loan_columns(dates: DateRule) -> ColumnMapping:
    """Map loan columns. Unmapped statuses become null."""
    return {
        "loan_id": "loan_id",
        "date_granted": dates.read("date"),
        "account_id": "account_id",
        "amount_granted": "amount",
        "loan_duration_months": "duration",
        "monthly_payments_amount": "payments",
        "loan_status_update": recode("status", LoanStatus.labels()),
    }


def _transaction_columns(dates: DateRule) -> ColumnMapping:
    """Map transaction columns. Unmapped types and operations become ``unknown``; unmapped purposes become empty."""
    return {
        "transaction_id": "trans_id",
        "account_id": "account_id",
        # The generator blocks predicate pushdown, so filtering on this column does not parse the date again.
        "transaction_date": F.explode(F.array(dates.read("date"))),
        "transaction_type": recode("type", TransactionType.labels(), UNKNOWN),
        "transaction_operation": recode("operation", Operation.labels(), UNKNOWN),
        "transaction_amount": "amount",
        "account_balance_after_transaction": "balance",
        "transaction_characterisation": recode("k_symbol", Purpose.labels(), ""),
        "bank_code": "bank",
        "partner_account_id": "account",
    }


# Maps each staging view to its raw table and column mapping function.
VIEWS = {
    "stg_accounts": ("src_accounts", _account_columns),
    "stg_clients": ("src_clients", _client_columns),
    "stg_credit_cards": ("src_cards", _credit_card_columns),
    "stg_demographic_districts": (
        "src_demographic_district",
        _demographic_district_columns,
    ),
    "stg_dispositions": ("src_disposition", _disposition_columns),
    "stg_loans": ("src_loans", _loan_columns),
    "stg_transactions": ("src_transactions", _transaction_columns),
}


def decode(df: DataFrame, name: str, *passthrough_columns: str) -> DataFrame:
    """Convert raw rows (batch or streaming) to a staging view's schema, keeping ``passthrough_columns`` unchanged."""
    return df.select(
        *_view_columns(name, DateRule.of(df.sparkSession)), *passthrough_columns
    )


def staged(raw: RawTables, name: str) -> DataFrame:
    """Build a staging model from the current rows of its raw table.

    Full extracts repeat every ID in every load. Transactions are rarely duplicated, so only duplicates are shuffled.
    """
    raw_table, _ = VIEWS[name]
    return decode(
        raw.current(raw_table, few_repeats=raw_table == "src_transactions"), name
    )


def provide_view(raw: RawTables, name: str) -> DataFrame:
    """Register a staging model as a temporary view under its name and return it."""
    view = staged(raw, name)
    view.createOrReplaceTempView(name)
    return view


def register_warehouse_views(warehouse: Warehouse) -> None:
    """Register temporary views for the current snapshot of every warehouse table and for their staging models.

    Partitioned tables expose their partition column, such as ``partition_year``, to allow partition pruning.
    """
    table_names = warehouse.table_names()
    raw = warehouse.raw()
    for name in table_names:
        warehouse.table(name).read_partitioned().createOrReplaceTempView(name)
    for name, (raw_table, _) in VIEWS.items():
        if raw_table in table_names:
            provide_view(raw, name)


@built_once
def _view_columns(name: str, dates: DateRule) -> list[Column]:
    _, build_mapping = VIEWS[name]
    return alias_columns(build_mapping(dates))
