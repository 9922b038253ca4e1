"""A second Spark session configured to produce large-cluster query plans."""

import pytest

from ledgerhouse.sources.scratch import create_small_dataframe


@pytest.fixture
def scattered(spark):
    """Like ``frame``, but with many small partitions, tiny Arrow batches and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return lambda schema, rows: create_small_dataframe(
        session, rows, schema
    ).repartition(3)
