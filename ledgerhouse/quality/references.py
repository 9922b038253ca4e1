"""Referential integrity checks for the raw tables. The source system does not enforce foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.codes import OWNER
from ledgerhouse.functions.columns import alias_columns, sum_or_zero, sums
from ledgerhouse.operators.reshape import union_all
from ledgerhouse.sources.schemas import SOURCES
from ledgerhouse.sources.scratch import create_small_dataframe
from ledgerhouse.sources.warehouse import RawTables

# Each foreign key references the raw table whose primary key has the same name.
REFERENCES = {
    "src_accounts": ["district_id"],
    "src_clients": ["district_id"],
    "src_disposition": ["client_id", "account_id"],
    "src_cards": ["disp_id"],
    "src_loans": ["account_id"],
    "src_permanent_orders": ["account_id"],
    "src_transactions": ["account_id"],
}


def count_orphan_references(raw: RawTables) -> DataFrame:
    """Count the total, null and orphaned rows for each foreign key.

    Rows are aggregated by key value before the join, so each distinct value is looked up only once.
    """
    foreign_keys = {
        table: {f"{table}.{column}": column for column in columns}
        for table, columns in REFERENCES.items()
    }
    parent_keys = {column for columns in REFERENCES.values() for column in columns}
    children = union_all(
        _values(raw.current(table), columns, "reference")
        for table, columns in foreign_keys.items()
    )
    parents = union_all(
        _values(raw.loads(source.table), {source.key: source.key}, "target")
        for source in SOURCES
        if source.key in parent_keys
    )
    joined = (
        children.groupBy("reference", "value")
        .count()
        .withColumn("target", F.substring_index("reference", ".", -1))
        .join(
            parents.distinct().withColumn("found", F.lit(True)),
            ["target", "value"],
            "left",
        )
    )
    all_references = [
        (label,) for columns in foreign_keys.values() for label in columns
    ]
    is_orphan = F.isnotnull("value") & F.isnull("found")
    return (
        union_all(
            [
                joined,
                create_small_dataframe(
                    children.sparkSession, all_references, "reference string"
                ),
            ]
        )
        .groupBy("reference")
        .agg(
            sum_or_zero("count").alias("child_rows"),
            sum_or_zero("count", where=F.isnull("value")).alias("null_rows"),
            sum_or_zero("count", where=is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )


def find_ownership_violations(
    accounts: DataFrame,
    dispositions: DataFrame,
    transactions: DataFrame,
    loans: DataFrame,
) -> DataFrame:
    """Return accounts without exactly one OWNER disposition, with the number of fact rows that extra owners add."""
    is_owner = F.col("type") == OWNER
    owner_cols = alias_columns(
        {"owners": is_owner.cast("int"), "owner": F.when(is_owner, F.col("client_id"))}
    )
    account_dfs = [
        accounts.select("account_id"),
        dispositions.select("account_id", *owner_cols),
        transactions.groupBy("account_id").agg(F.count("*").alias("transactions")),
        loans.groupBy("account_id").agg(F.count("*").alias("loans")),
    ]
    return (
        union_all(account_dfs)
        .filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            *sums("owners", "transactions", "loans"),
            F.collect_set("owner").alias("clients"),
        )
        .filter("owners <> 1")
        .selectExpr(
            "account_id",
            "if(owners = 0, 'no_owner', 'several_owners') AS problem",
            "owners",
            "sort_array(clients) AS owner_client_ids",
            "transactions",
            "loans",
            "transactions * greatest(owners - 1, 0) AS surplus_fact_rows",
        )
    )


def _values(df: DataFrame, columns: Mapping[str, str], label_col: str) -> DataFrame:
    """Unpivot ``columns`` into a string ``value`` column, with each column's mapping key in ``label_col``."""
    string_cols = {
        name: F.col(column).cast("string") for name, column in columns.items()
    }
    return df.unpivot([], alias_columns(string_cols), label_col, "value")
