"""Incremental refresh of the daily balance fact table.

A refresh reads only unprocessed raw rows, then recomputes and upserts only the affected account-days. To do so
it maintains state tables of current transactions, dispositions, clients and owners.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.concurrency import run_concurrently
from ledgerhouse.models import marts, staging
from ledgerhouse.models.catalog import MARTS
from ledgerhouse.models.postings import CurrentPostings, to_postings
from ledgerhouse.operators.latest import latest_per_key
from ledgerhouse.session import small_tasks
from ledgerhouse.sources.schemas import BY_TABLE, LOAD_ORDER
from ledgerhouse.sources.scratch import IntermediateResults
from ledgerhouse.sources.tables import CommitMetadata
from ledgerhouse.sources.warehouse import RawTables, Warehouse

DAILY_FACT = "fact_daily_account_closing_balance"
INPUT_TABLES = ("src_transactions", "src_disposition", "src_clients")


def refresh_daily_balances(
    warehouse: Warehouse, raw: RawTables, cutoff_date: date
) -> DataFrame:
    """Apply loads up to and including ``cutoff_date`` to the fact table, and return the rows written.

    Handles late-arriving rows, corrections that move a transaction, and ownership changes. Days left without
    transactions are deleted. The fact's commit metadata records which parts of each raw table were processed, so
    rows added later under an already processed date are still picked up. A full rebuild happens on the first run and
    whenever the fact and state tables were not last written by the same refresh, such as after an interruption.
    """
    with small_tasks(warehouse.spark):
        return _refresh(warehouse, raw, cutoff_date)


def _refresh(warehouse: Warehouse, raw: RawTables, cutoff_date: date) -> DataFrame:
    fact = warehouse.table(DAILY_FACT)
    postings = CurrentPostings(warehouse, "refresh_postings")
    owners, *owner_inputs = (
        warehouse.table(f"refresh_{name}")
        for name in ("owners", "dispositions", "clients")
    )
    refresh_ids = {
        table.notes.get("refresh")
        for table in (fact, postings.by_id, postings.by_month, owners, *owner_inputs)
    }
    checkpoint = fact.notes if len(refresh_ids) == 1 and None not in refresh_ids else {}

    next_checkpoint = {"parts": {name: raw.parts(name) for name in INPUT_TABLES}}
    next_checkpoint["through"] = max(str(cutoff_date), checkpoint.get("through", ""))
    if all(checkpoint.get(name) == value for name, value in next_checkpoint.items()):
        return fact.read().limit(0)
    metadata = {"refresh": uuid.uuid4().hex}
    transactions, *updates = (
        _read_unprocessed_rows(raw, name, checkpoint, next_checkpoint)
        for name in INPUT_TABLES
    )

    def merge_updates(index: int) -> DataFrame:
        df = (
            updates[index].union(owner_inputs[index].read())
            if checkpoint
            else updates[index]
        )
        return (
            owner_inputs[index]
            .replace(latest_per_key(df, df.columns[:1], LOAD_ORDER), metadata)
            .read()
        )

    dispositions, clients = run_concurrently(
        warehouse.spark, merge_updates, range(len(owner_inputs))
    )
    previous_owners = owners.read() if checkpoint else None
    owners.replace(
        marts.build_account_owners(
            staging.decode(dispositions, "stg_dispositions"), clients
        ),
        metadata,
    )
    if not checkpoint:
        with postings.restart(to_postings(transactions), metadata) as all_transactions:
            daily_balances = marts.build_daily_fact_from_staging(
                all_transactions, owners.read()
            )
            return (
                MARTS[DAILY_FACT]
                .store(fact, daily_balances, metadata | next_checkpoint)
                .read()
            )

    with IntermediateResults(warehouse.spark) as scratch:
        accounts = scratch.write(
            "accounts",
            _find_accounts_with_owner_changes(previous_owners, owners.read()),
        )
        with postings.apply(
            to_postings(transactions),
            metadata,
            None if accounts.isEmpty() else accounts,
        ) as affected:
            daily_balances = marts.build_daily_fact_from_staging(
                affected.transactions, owners.read()
            )
            draft = fact.draft_upsert(
                daily_balances, marts.ACCOUNT_DAY_KEYS, clear=affected.days
            )
            draft.publish(metadata | next_checkpoint)
    return draft.rows


def _read_unprocessed_rows(
    raw: RawTables,
    table: str,
    checkpoint: CommitMetadata,
    next_checkpoint: CommitMetadata,
) -> DataFrame:
    """Read all rows of new or changed parts, and only later loads from the others. Parquet statistics skip the rest."""
    processed_parts = checkpoint["parts"][table] if checkpoint else {}
    parts = next_checkpoint["parts"][table]
    unchanged_paths = {
        path
        for path, written_at in parts.items()
        if processed_parts.get(path) == written_at
    }
    df = raw.loads_in(table, sorted(parts.keys() - unchanged_paths))
    if unchanged_paths:
        is_after_checkpoint = F.col("load_date") > date.fromisoformat(
            checkpoint["through"]
        )
        df = df.unionByName(
            raw.loads_in(table, sorted(unchanged_paths)).filter(is_after_checkpoint)
        )
    within_cutoff = df.filter(
        F.col("load_date") <= date.fromisoformat(next_checkpoint["through"])
    )
    return within_cutoff.select(*BY_TABLE[table].columns, *LOAD_ORDER)


def _find_accounts_with_owner_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the accounts whose owner count changed in any district."""
    return (
        before.withColumn("weight", F.lit(-1))
        .union(after.withColumn("weight", F.lit(1)))
        .groupBy("account_id", "district_id")
        .agg(F.sum("weight").alias("gained"))
        .filter("gained <> 0")
        .select("account_id")
    )
