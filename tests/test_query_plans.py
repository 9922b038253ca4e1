"""Check physical plans for the optimizations that keep jobs fast on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerhouse.ingest.replacing import compact_raw_tables
from ledgerhouse.models import marts
from ledgerhouse.models.ledger import Ledger, closing_balances
from ledgerhouse.models.staging import staged
from ledgerhouse.operators.joins import lookup
from ledgerhouse.sources.schemas import BY_TABLE
from ledgerhouse.sources.warehouse import RawTables
from tests.comparing import assert_tables_equal


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled and a skewed-partition threshold of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def make_skewed_df(session):
    """Build a DataFrame in which one account holds a third of the rows."""
    account_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    )
    return session.range(30_000, numPartitions=6).select(
        F.xxhash64("id").alias("id"), account_id.alias("account_id")
    )


def test_deduplicates_before_shuffle_and_prunes_unused_columns(
    cluster, data_dirs, plan_of
):
    plan = plan_of(
        closing_balances(Ledger.open(cluster, data_dirs["sample"]).transactions)
    )
    operators = extract_plan_operators(plan)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert operators.count("Exchange") == 2
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "trans_id",
        "account_id",
        "date",
        "balance",
        "load_date",
        "line_no",
    ]


def test_compacted_table_is_read_instead_of_earlier_loads(
    warehouse, data_dirs, plan_of
):
    def load(table, dataset):
        warehouse.raw_table(table).attach([f"{data_dirs[dataset]}/{table}.parquet"])

    def read_and_verify_transactions():
        raw = warehouse.raw()
        transactions_df = Ledger(raw).transactions
        assert_tables_equal(transactions_df, Ledger(RawTables(raw.loads)).transactions)
        assert not any(
            data_dirs["awkward"] in file for file in transactions_df.inputFiles()
        )
        return transactions_df

    for table in BY_TABLE:
        load(table, "awkward")
    compact_raw_tables(warehouse.raw(), warehouse)
    assert "Exchange" not in extract_plan_operators(
        plan_of(read_and_verify_transactions())
    )
    load("src_transactions", "sample")
    assert "Exchange" in extract_plan_operators(plan_of(read_and_verify_transactions()))


def test_daily_fact_uses_single_hash_aggregation(cluster, data_dirs, plan_of, tmp_path):
    transactions_df = staged(
        RawTables.open(cluster, data_dirs["empty"]), "stg_transactions"
    )
    stored_df = cluster.read.schema(
        transactions_df.schema.add("district_id", "long")
    ).parquet(str(tmp_path))
    operators = extract_plan_operators(
        plan_of(marts.fact_daily_account_closing_balance(stored_df))
    )
    assert [
        operator
        for operator in operators
        if operator not in ("Filter", "Project", "AdaptiveSparkPlan")
    ] == [
        "Scan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_as_of_filter_is_pushed_down_to_scan(cluster, data_dirs, plan_of):
    raw = RawTables.open(cluster, data_dirs["sample"])
    plan = plan_of(raw.as_of(raw.load_dates("src_cards")[0]).current("src_cards"))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(load_date", plan)


def test_owner_join_splits_skewed_partition(cluster, plan_of):
    clients_df = cluster.range(1000).selectExpr(
        "id AS client_id", "id % 7 AS district_id"
    )
    dispositions_df = clients_df.selectExpr(
        "client_id", "string(client_id) AS account_id", "'OWNER' AS type"
    )
    fact_df = marts.fact_transaction(
        make_skewed_df(cluster), dispositions_df, clients_df
    )
    assert fact_df.toArrow().num_rows == 30_000
    assert "skew=true" in plan_of(fact_df)


def test_lookup_against_aggregated_table_splits_skewed_partition(cluster, plan_of):
    skewed_df = make_skewed_df(cluster)
    joined_df = lookup(skewed_df, skewed_df.groupBy("account_id").count(), "account_id")
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in plan_of(joined_df)
