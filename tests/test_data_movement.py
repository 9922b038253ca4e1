"""Test that jobs avoid unnecessary sorts, shuffles and writes of large tables without changing results."""

import uuid
from contextlib import contextmanager
from datetime import date, timedelta
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerhouse.functions import money
from ledgerhouse.models.staging import staged
from ledgerhouse.operators import latest, reachability
from ledgerhouse.operators.compare import count_changes
from ledgerhouse.plans.daily import bootstrap_from_exports
from ledgerhouse.plans.incremental import refresh_daily_balances
from ledgerhouse.plans.refresh import refresh_models
from ledgerhouse.sources.schemas import BY_TABLE
from ledgerhouse.sources.warehouse import RawTables, Warehouse
from ledgerhouse.streaming import facts
from ledgerhouse.streaming.jobs import stream_daily_closing_balance
from tests import made_up
from tests.comparing import sorted_rows

MONDAY = date(1998, 6, 1)
TUESDAY = date(1998, 6, 2)
ROW_COUNT = 20_000


@contextmanager
def shuffles(spark):
    """Yield shuffle write metrics for the jobs in a ``with`` block. ``rows`` and ``bytes`` are set on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)


def posting(number, load=MONDAY, amount=1.0):
    return (
        number,
        str(number % 50),
        "960102",
        "PRIJEM",
        None,
        amount,
        1.0,
        None,
        None,
        None,
        load,
        number,
    )


@pytest.fixture
def exports(tmp_path):
    """Write a large transaction export in which the second load corrects one transaction."""
    rows = [*map(posting, range(ROW_COUNT)), posting(5, TUESDAY, 2.0)]
    return made_up.write_tables(tmp_path / "exports", {"src_transactions": rows})


def test_staging_shuffles_only_duplicate_transactions(spark, exports):
    with shuffles(spark) as shuffled:
        staged_df = staged(RawTables.open(spark, exports), "stg_transactions")
        actual = sorted_rows(staged_df.select("transaction_id", "transaction_amount"))
    assert actual == [
        (trans_id, 2.0 if trans_id == 5 else 1.0) for trans_id in range(ROW_COUNT)
    ]
    assert 0 < shuffled.rows < ROW_COUNT / 20


@pytest.mark.parametrize("max_masks", [0, 1000])
def test_latest_per_id_handles_any_id_and_version_count(frame, max_masks):
    rng = Random(1)
    version_counts = {
        key: rng.randint(1, 2 if key < 200 else 5) for key in range(-130, 400)
    }
    version_counts |= {None: 3, 2**63 - 1: 2, -(2**63): 3, 10**9: 1, 10**10: 500}
    rows = [
        (key, version)
        for key, count in version_counts.items()
        for version in range(count)
    ]
    actual_df = latest.latest_per_id(
        frame("id bigint, version int", rows), "id", ["version"], max_masks=max_masks
    )
    expected_df = frame(
        "id bigint, version int",
        [(key, count - 1) for key, count in version_counts.items()],
    )
    assert sorted_rows(actual_df) == sorted_rows(expected_df)


def test_count_changes_does_not_shuffle_full_rows(spark):
    before_df, after_df = (
        spark.range(n, ROW_COUNT + n).selectExpr("id", "sha2(string(id), 256) AS text")
        for n in (0, 3)
    )
    with shuffles(spark) as shuffled:
        assert sorted_rows(count_changes(after_df, before_df)) == [(ROW_COUNT, 3, 3)]
    assert shuffled.bytes < 2 * ROW_COUNT * 16
    with shuffles(spark) as shuffled:
        assert sorted_rows(count_changes(after_df, before_df, "id")) == [
            (ROW_COUNT, 3, 3)
        ]
    assert shuffled.rows < ROW_COUNT / 10


@pytest.mark.parametrize("stored_by", [None, "id"])
def test_count_changes_detects_duplicates_and_values_moved_between_columns(
    frame, stored_by
):
    schema = "id bigint, a string, b string"
    unchanged = [(None, None, None), (900, "x", None)]
    before = [
        *unchanged,
        (1, "x", None),
        (100, "ab", "c"),
        (200, "y", "y"),
        (300, "p", "p"),
        (301, "q", "q"),
    ]
    after = [
        *unchanged,
        unchanged[0],
        (1, None, "x"),
        (100, "a", "bc"),
        *[(200, "y", "y")] * 3,
        (300, "q", "q"),
        (301, "p", "p"),
    ]
    assert sorted_rows(
        count_changes(frame(schema, after), frame(schema, before), stored_by)
    ) == [(10, 7, 4)]


def test_combined_sums_match_separate_sums_and_shuffle_less(spark, frame):
    rng = Random(4)
    amount = F.col("amount")
    outgoing = F.col("outgoing")
    edge_cases = [
        None,
        0.0,
        0.005,
        -1.005,
        0.00499999,
        9_999_999.99,
        1e7,
        2e12 + 0.25,
        1e17,
        -1e300,
        2e21,
        3e21,
        12.5,
    ]
    amounts = [
        (key, rng.choice(edge_cases))
        for key in range(-500, 0)
        for _ in range(rng.randint(1, 4))
    ]
    amounts += [(key, rng.randrange(10**7) / 100) for key in range(ROW_COUNT)]
    rows = [(*row, rng.choice([True, False, None])) for row in amounts]
    grouped = frame("id int, amount double, outgoing boolean", rows).groupBy("id")

    def measure_aggregation(*sums):
        with shuffles(spark) as shuffled:
            rounded = [
                money.round_sum(total, factor)
                for total in sums
                for factor in (None, F.lit(3))
            ]
            totals = sorted_rows(grouped.agg(*rounded).toDF(*"abcde"))
        return totals, shuffled.bytes

    expected, separate_bytes = measure_aggregation(
        money.exact_sum(amount),
        money.exact_sum(F.when(outgoing, -amount).otherwise(amount)),
    )
    actual, combined_bytes = measure_aggregation(
        *money.exact_sum_and_net(amount, outgoing)
    )
    assert actual == expected
    assert combined_bytes < 0.6 * separate_bytes


def test_model_refresh_uses_small_partitions_and_restores_session_config(
    spark, exports, tmp_path
):
    session, snapshots = spark.newSession(), []
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )

    def capture_config(model=None):
        snapshots.append([session.conf.get(key, None) for key in config_keys])

    session.conf.set(config_keys[0], "2MB")
    refresh_models(
        RawTables.open(session, exports),
        Warehouse(session, str(tmp_path)),
        ["dim_account"],
        on_step=capture_config,
    )
    capture_config()
    assert snapshots == [["2MB", str(16 << 20)], ["2MB", None]]


def test_reduced_table_is_rewritten_only_after_enough_new_data(warehouse, frame):
    source = BY_TABLE["src_transactions"]

    def load(rows):
        warehouse.raw_table(source.table).append(frame(source.schema, rows))
        staged_df = staged(warehouse.raw(reducing=True), "stg_transactions")
        (totals,) = sorted_rows(
            staged_df.selectExpr("count(*)", "sum(transaction_amount)")
        )
        return *totals, warehouse.table(source.reduced_table).manifest.version

    assert load(map(posting, range(100))) == (100, 100.0, 1)
    assert load([posting(5, TUESDAY, 3.0), posting(100, TUESDAY)]) == (101, 103.0, 1)
    assert load(posting(trans_id, TUESDAY) for trans_id in range(101, 130)) == (
        130,
        132.0,
        2,
    )


def test_earliest_arrival_avoids_clustering_inactive_days_and_reshuffling_settled_edges(
    spark, frame
):
    days = [MONDAY + timedelta(offset) for offset in range(400)]
    chain = [
        (f"link {step}", f"link {step + 1}", days[100 * step]) for step in range(4)
    ]
    edges = chain + [
        ("link 0", f"payee {payee_id}", day)
        for payee_id in range(ROW_COUNT // len(days))
        for day in days
    ]
    start_nodes = [("link 0", MONDAY)]
    input_dfs = frame("source string, target string, day date", edges), frame(
        "node string, day date", start_nodes
    )
    with shuffles(spark) as shuffled:
        actual = sorted_rows(reachability.earliest_arrival(*input_dfs))
    assert actual == sorted(
        {
            *start_nodes,
            *(edge[1:] for edge in edges if edge in chain or edge[2] == MONDAY),
        }
    )
    assert shuffled.rows < 4 * ROW_COUNT


def test_bootstrapped_exports_are_reduced_only_once(
    warehouse, exports, frame, tmp_path
):
    source = BY_TABLE["src_transactions"]
    bootstrap_from_exports(warehouse, exports)
    (tmp_path / "exports" / "src_transactions.parquet").write_text(
        "corrupted for the test"
    )
    warehouse.table(source.table).append(
        frame(source.schema, [posting(ROW_COUNT, TUESDAY)])
    )
    assert (
        staged(warehouse.raw(reducing=True), "stg_transactions").count()
        == ROW_COUNT + 1
    )
    assert warehouse.table(source.reduced_table).manifest.version == 1


def test_refresh_shuffles_stored_transactions_only_to_partition_them(
    spark, exports, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    raw = RawTables.open(session, exports)
    with shuffles(session) as initial_shuffle:
        refresh_daily_balances(warehouse, raw, MONDAY)
    with shuffles(session) as incremental_shuffle:
        upserts_df = refresh_daily_balances(warehouse, raw, TUESDAY)
    assert sorted_rows(upserts_df) == [
        ("5", date(1996, 1, 2), None, 400, 1.0, 401.0, 401.0)
    ]
    assert initial_shuffle.rows < 2.1 * ROW_COUNT
    assert incremental_shuffle.rows < ROW_COUNT / 10


def test_stream_backfill_uses_small_partitions_and_shuffles_backlog_twice(
    spark, exports, monkeypatch
):
    original_update = facts._update_balances
    batch_metrics = []

    def update_with_metrics(warehouse, batch_df, number):
        with shuffles(spark) as shuffled:
            original_update(warehouse, batch_df, number)
        batch_metrics.append(
            (
                warehouse.spark.conf.get("spark.sql.files.maxPartitionBytes"),
                round(shuffled.rows / ROW_COUNT),
            )
        )

    monkeypatch.setattr(facts, "_update_balances", update_with_metrics)
    balances_df = stream_daily_closing_balance(spark.newSession(), exports)
    assert sorted_rows(
        balances_df.selectExpr("count(*)", "sum(net_transaction_value)")
    ) == [(50, ROW_COUNT + 1.0)]
    assert batch_metrics == [(str(16 << 20), 2), (str(16 << 20), 0)]
