"""Graph jobs that run on a data directory or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.models.ledger import Ledger
from ledgerhouse.networks import transfers
from ledgerhouse.networks.households import assign_households
from ledgerhouse.networks.posting_order import infer_intraday_order


def client_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients connected through shared accounts and compute their joint loan exposure."""
    ledger = Ledger.open(spark, data_dir)
    return assign_households(ledger.dispositions, ledger.loans)


def shared_partner_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that share private partners, which may indicate related account holders."""
    return transfers.shared_partners(Ledger.open(spark, data_dir).transactions)


def payment_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts and external partners by weighted PageRank over the transfer graph."""
    return transfers.rank_network(Ledger.open(spark, data_dir).transactions)


def debtor_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that funds from bad debtors could have reached, following transfers in chronological order."""
    ledger = Ledger.open(spark, data_dir)
    return transfers.trace_debtor_funds(ledger.transactions, ledger.loans)


def intraday_posting_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the order of each day's postings from their balances."""
    return infer_intraday_order(Ledger.open(spark, data_dir).transactions)
