"""Helpers for reading a feed of raw rows and applying its micro-batches to warehouse tables.

Rows can arrive years late and ids can reappear at any time, so no watermark could safely evict streaming
state. These streams therefore keep their state in warehouse tables rather than in Spark's state store.
The tables are partitioned by id range or by month, and each batch reads only the partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from ledgerhouse.sources.schemas import BY_TABLE
from ledgerhouse.sources.tables import Table
from ledgerhouse.sources.warehouse import Warehouse

# Applies one micro-batch, passed with its batch id, to a warehouse. Must be idempotent.
BatchSink = Callable[[Warehouse, DataFrame, int], None]


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a recursive reader for files of any age. By default Spark skips files a week older than the newest."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def read_feed(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files under ``feed_dir`` using a raw table's schema.

    A load stays in a single micro-batch if it is moved in as a whole folder, or written while the stream is stopped.
    """
    return create_file_stream_reader(spark, BY_TABLE[table].schema).parquet(feed_dir)


def create_warehouse_writer(
    stream_df: DataFrame, sink: BatchSink, warehouse: Warehouse, checkpoint_name: str
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch to ``sink`` and resumes from a named checkpoint in the warehouse."""
    warehouse_dir = warehouse.location.absolute()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sink(Warehouse(batch.sparkSession, warehouse_dir), batch, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse_dir}/checkpoints/{checkpoint_name}"
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table already contains a batch. Spark replays any batch it did not checkpoint as complete."""
    return table.notes.get("batch", -1) >= batch_id
