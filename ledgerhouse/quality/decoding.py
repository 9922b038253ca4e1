"""Checks for raw values that staging cannot decode. Values are deduplicated first, so each is parsed only once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.birth_numbers import birth_date
from ledgerhouse.functions.codes import (
    LoanStatus,
    Operation,
    Purpose,
    StatementFrequency,
    TransactionType,
)
from ledgerhouse.functions.columns import is_one_of
from ledgerhouse.functions.dates import legacy_date, loose_date
from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.reshape import union_all
from ledgerhouse.sources.warehouse import RawTables

CODE_FIELDS = {
    "src_transactions.type": TransactionType,
    "src_transactions.operation": Operation,
    "src_transactions.k_symbol": Purpose,
    "src_accounts.frequency": StatementFrequency,
    "src_loans.status": LoanStatus,
}
DATE_FIELDS = (
    "src_transactions.date",
    "src_accounts.date",
    "src_loans.date",
    "src_cards.issued",
)
BIRTH_NUMBER_FIELD = "src_clients.birth_number"


def find_undecodable_values(raw: RawTables) -> DataFrame:
    """Return the codes, dates and birth numbers that staging decodes as unknown, empty or null."""
    field = F.col("field")
    is_invalid = F.when(field == BIRTH_NUMBER_FIELD, birth_date("raw_value").isNull())
    for name, codes in CODE_FIELDS.items():
        is_invalid = is_invalid.when(field == name, ~is_one_of("raw_value", codes))
    is_invalid = is_invalid.otherwise(legacy_date("raw_value").isNull())
    # Referencing row_count prevents predicate pushdown below the aggregation, so each distinct value is checked once.
    invalid_count = F.col("row_count") * is_invalid.cast("int")
    return _distinct_texts(
        raw, [*CODE_FIELDS, *DATE_FIELDS, BIRTH_NUMBER_FIELD]
    ).filter(invalid_count > 0)


def build_date_parse_lookup(raw: RawTables) -> DataFrame:
    """Build a lookup table for repairing dates, with the strict and best-effort parse of every date string.

    ``outcome`` is ``valid`` if staging parses the string, ``recovered`` if it only matches a lenient format
    (given in ``form``), and ``unreadable`` otherwise.
    """
    return _with_parsed_dates(
        _distinct_texts(raw, DATE_FIELDS).drop("latest_load_date"), "raw_value"
    )


def parse_entry_dates(entries: DataFrame) -> DataFrame:
    """Parse each entry's ``date_text`` as in ``build_date_parse_lookup``. Nulls are marked ``unreadable``."""
    date_lookup = _with_parsed_dates(
        entries.select("date_text").distinct(), "date_text"
    )
    parsed_entries = lookup(entries, date_lookup, "date_text").fillna(
        {"outcome": "unreadable"}
    )
    return parsed_entries.select(*entries.columns, *date_lookup.columns[1:])


def _with_parsed_dates(df: DataFrame, text_col: str) -> DataFrame:
    is_parsed = F.isnotnull("loose.day")
    outcome = (
        F.when(F.isnotnull("strict_date"), "valid")
        .when(is_parsed, "recovered")
        .otherwise("unreadable")
    )
    return df.withColumns(
        {"strict_date": legacy_date(text_col), "loose": loose_date(text_col)}
    ).select(
        *df.columns,
        "strict_date",
        F.col("loose.day").alias("parsed_date"),
        F.when(is_parsed, F.col("loose.form")).alias("form"),
        outcome.alias("outcome"),
    )


def _distinct_texts(raw: RawTables, fields: Sequence[str]) -> DataFrame:
    """Count current rows per distinct non-null value of each ``table.column`` field, scanning each table once."""
    by_table = defaultdict(list)
    for field in fields:
        table, column = field.split(".")
        by_table[table].append(F.col(column).alias(field))
    dfs = (
        raw.current(table).unpivot("load_date", cols, "field", "raw_value")
        for table, cols in by_table.items()
    )
    return (
        union_all(dfs)
        .filter("raw_value IS NOT NULL")
        .groupBy("field", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.max("load_date").alias("latest_load_date"),
        )
    )
