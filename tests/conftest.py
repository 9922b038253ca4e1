"""Shared Spark session, datasets, and end-to-end job results, which are precomputed concurrently."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerhouse.registry import get_all_jobs
from ledgerhouse.session import build_session
from ledgerhouse.sources.scratch import create_small_dataframe
from ledgerhouse.sources.warehouse import Warehouse
from tests import made_up
from tests.comparing import connect_duckdb

MAX_CONCURRENT_JOBS = 4
PROVIDED_DATASETS = {"sample": "sf0.01", "large": "sf0.1"}

TEST_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Thousands of tiny stages run once each, so the JVM's optimising JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    # Fail on implicit cross joins.
    "spark.sql.crossJoin.enabled": "false",
}

# Run the edge-case dataset with large-cluster query plans, a time zone where DST skips midnight, and sorted writes.
EDGE_CASE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.maxConcurrentOutputFileWriters": "0",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataDirs(dict):
    """Map dataset names to directories. Provided datasets are resolved only when a test requests them."""

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            raise RuntimeError(
                f"Set TEST_DATA_DIR to the folder that holds {PROVIDED_DATASETS[name]}"
            )
        return str(Path(os.environ["TEST_DATA_DIR"], PROVIDED_DATASETS[name]))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    datasets = {
        "awkward": made_up.make_edge_case_tables(),
        "huge": made_up.make_tables_with_overflow_amounts(),
        "empty": {},
    }
    return DataDirs(
        {
            name: made_up.write_tables(tmp_path_factory.mktemp(name), datasets[name])
            for name in datasets
        }
    )


@pytest.fixture(scope="session")
def pending_results(spark, data_dirs, request):
    """Submit every job that the selected tests need and yield futures keyed by ``(job, data)``."""

    def run_job(job, data):
        session = spark.newSession()
        if data == "awkward":
            for name, value in EDGE_CASE_SETTINGS.items():
                session.conf.set(name, value)
        return get_all_jobs()[job](session, data_dirs[data]).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    runs = dict.fromkeys((params["job"], params["data"]) for params in test_params)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {args: pool.submit(run_job, *args) for args in runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(pending_results, job, data):
    """Return the output of the test's ``job`` on its ``data`` as an Arrow table."""
    return pending_results[job, data].result()


@pytest.fixture
def duck(data_dirs, data):
    """Yield a DuckDB connection to the dataset named by the test's ``data``."""
    with connect_duckdb(data_dirs[data]) as connection:
        yield connection


@pytest.fixture
def frame(spark):
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
