"""Graph analysis of transfers between the bank's accounts and their partners at other banks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.pagerank import pagerank
from ledgerhouse.operators.reachability import earliest_arrival
from ledgerhouse.sources.scratch import materialize


def rank_network(transactions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for accounts and partners, weighting transfers by amount."""
    scores = pagerank(
        _transfers(transactions).withColumnRenamed("amount", "weight"), iterations
    )
    return _with_bank_and_number(scores).selectExpr(
        "if(bank = '', 'account', 'partner') AS kind", "bank", "number", "score"
    )


def trace_debtor_funds(transactions: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the accounts that funds from a bad loan could have reached, with the earliest arrival date."""
    bad_loans = loans.filter("is_bad").dropna(subset=["account_id", "date_granted"])
    debtors = bad_loans.groupBy(_internal_account_node().alias("node")).agg(
        F.min("date_granted").alias("day")
    )
    return (
        _with_bank_and_number(
            earliest_arrival(
                _transfers(transactions).filter("day IS NOT NULL"), debtors
            )
        )
        .filter("bank = ''")
        .join(debtors.toDF("node", "first_debt"), "node", "left")
        .selectExpr(
            "number AS account_id",
            "day AS reached_date",
            "first_debt IS NOT NULL AS is_debtor",
        )
    )


def shared_partners(
    transactions: DataFrame, max_accounts_per_partner: int = 50, min_shared: int = 2
) -> DataFrame:
    """Return account pairs with partners in common and the Jaccard similarity of their partner sets.

    Partners with more than ``max_accounts_per_partner`` accounts are treated as institutions and excluded, as they
    do not indicate related accounts. Detecting one takes only one account over the limit, so Spark can apply a
    group limit before the shuffle. The limit also bounds the number of pairs generated per partner.
    """
    partner_window = Window.partitionBy("partner")
    private_edges = materialize(
        transactions.filter("account_id IS NOT NULL AND has_partner")
        .select("account_id", _partner_node().alias("partner"))
        .distinct()
        .withColumn("place", F.row_number().over(partner_window.orderBy("account_id")))
        .filter(F.col("place") <= max_accounts_per_partner + 1)
        .select(
            "account_id", "partner", F.count("*").over(partner_window).alias("accounts")
        )
        .filter(F.col("accounts") <= max_accounts_per_partner)
    )
    # Prune accounts that have too few shared partners overall to appear in any pair.
    is_shared = F.col("accounts") > 1
    eligible_accounts = (
        private_edges.groupBy("account_id")
        .agg(F.count("*").alias("partners"), F.count_if(is_shared).alias("shareable"))
        .filter(F.col("shareable") >= min_shared)
    )
    shared_count = F.col("shared_partners")
    return (
        lookup(
            private_edges.filter(is_shared), eligible_accounts, "account_id", "inner"
        )
        .groupBy("partner")
        .agg(
            F.sort_array(F.collect_list(F.struct("account_id", "partners"))).alias(
                "members"
            )
        )
        .selectExpr("members", "posexplode(members) AS (index, a)")
        .selectExpr("a", "explode(slice(members, index + 2, size(members))) AS b")
        .selectExpr(
            "a.account_id AS account_a",
            "b.account_id AS account_b",
            "a.partners + b.partners AS partners",
        )
        .groupBy("account_a", "account_b", "partners")
        .agg(F.count("*").alias("shared_partners"))
        .filter(shared_count >= min_shared)
        .select(
            "account_a",
            "account_b",
            shared_count,
            (shared_count / (F.col("partners") - shared_count)).alias("similarity"),
        )
    )


def _transfers(transactions: DataFrame) -> DataFrame:
    """Build directed edges: account to partner for remittances, partner to account for collections."""
    is_outgoing = F.col("is_remittance")
    account_node = _internal_account_node()
    partner_node = _partner_node()
    return (
        transactions.filter("is_remittance OR is_collection")
        .filter("has_partner AND account_id IS NOT NULL AND amount > 0")
        .select(
            F.when(is_outgoing, account_node).otherwise(partner_node).alias("source"),
            F.when(is_outgoing, partner_node).otherwise(account_node).alias("target"),
            F.col("transaction_date").alias("day"),
            "amount",
        )
    )


def _partner_node() -> Column:
    """Build a partner's node id as ``<bank code length>:<bank code><account number>``."""
    return F.expr("concat(length(bank), ':', bank, account)")


def _internal_account_node() -> Column:
    """Build an internal account's node id, which has an empty bank code."""
    return F.concat(F.lit("0:"), "account_id")


def _with_bank_and_number(nodes: DataFrame) -> DataFrame:
    """Add ``bank`` and ``number`` columns parsed from the ``node`` id."""
    bank_length = F.substring_index("node", ":", 1).cast("int")
    bank_and_number = F.split("node", ":", 2)[1]
    return nodes.withColumns(
        {
            "bank": F.left(bank_and_number, bank_length),
            "number": F.substr(bank_and_number, bank_length + 1),
        }
    )
