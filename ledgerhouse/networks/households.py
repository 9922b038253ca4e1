"""Group clients into households based on shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import sum_or_zero, sums
from ledgerhouse.functions.money import from_cents
from ledgerhouse.operators.components import connected_components
from ledgerhouse.operators.joins import lookup
from ledgerhouse.sources.scratch import materialize


def assign_households(dispositions: DataFrame, loans: DataFrame) -> DataFrame:
    """Assign each client with an account to a household, with its size and running loan amount.

    The household id is its smallest client id. Each client is linked to the account's head (its smallest
    client id) rather than to every other client, which keeps the number of edges linear.
    """
    client_accounts = dispositions.select("client_id", "account_id").dropna().distinct()
    account_heads = client_accounts.groupBy("account_id").agg(
        F.min("client_id").alias("head")
    )
    exposure = (
        loans.filter("is_running")
        .groupBy("account_id")
        .agg(F.sum("cents").alias("owed"))
    )
    edges = materialize(
        lookup(
            client_accounts,
            account_heads.join(exposure, "account_id", "left"),
            "account_id",
        )
    )
    components = connected_components(edges, "client_id", "head").toDF(
        "client_id", "component"
    )

    # Attribute each account and its loans to the head client only, to avoid double counting.
    is_head = F.col("client_id") == F.col("head")
    clients = materialize(
        edges.groupBy("client_id")
        .agg(
            F.count_if(is_head).alias("accounts"),
            sum_or_zero("owed", where=is_head).alias("owed"),
        )
        .join(components, "client_id", "left")
        .select(
            "client_id",
            F.coalesce("component", "client_id").alias("household_id"),
            "accounts",
            "owed",
        )
    )
    household_totals = clients.groupBy("household_id").agg(
        F.count("*").alias("members"),
        *sums("accounts"),
        from_cents(F.sum("owed")).alias("running_loan_amount"),
    )
    members = clients.select("client_id", "household_id")
    return lookup(members, household_totals, "household_id").select(
        "client_id", *household_totals.columns
    )
