"""Exactly-once streaming ingestion of raw files into a warehouse.

Each micro-batch is one warehouse batch, and its epoch id is committed together with its rows. When Spark
replays a micro-batch after a restart, that id shows whether it was already committed.

Late data must never be dropped and ids are deduplicated across the full history, so no watermark could
ever evict entries from a state store. The jobs keep their state in warehouse tables instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.folders import Folder, temporary_scratch
from tillhouse.sources.tables import RawTable
from tillhouse.warehouse.gate import CheckedBatch
from tillhouse.warehouse.store import INCREMENTAL, Batch, Warehouse


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, table: RawTable, max_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving anywhere under ``inbox_dir`` as a stream.

    Files must arrive atomically and in source order. To deliver several at once, move in a folder containing them.
    A backlog is read as one micro-batch, or split into batches of ``max_bytes`` in order of file modification time.
    """
    rate_limit_options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return (
        spark.readStream.schema(table.schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(inbox_dir)
    )


def start_loading(
    stream_df: DataFrame,
    warehouse_dir: str,
    stream_name: str,
    load_batch: Callable[[Batch, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that runs ``load_batch`` on each micro-batch.

    ``every`` is the trigger interval, e.g. ``"5 minutes"``. If None, the query processes the available data and stops.
    """
    spark = stream_df.sparkSession

    def process_micro_batch(micro_batch_df: DataFrame, epoch_id: int) -> None:
        if epoch_id <= Warehouse(spark, warehouse_dir).bookmarks.get(stream_name, -1):
            return
        with temporary_scratch(), CheckedBatch(
            spark, warehouse_dir, INCREMENTAL, source=stream_name
        ) as batch:
            load_batch(batch, micro_batch_df)
            batch.bookmarks[stream_name] = epoch_id

    # Store the checkpoint in the warehouse, since it is valid only for that warehouse and only until its next rebuild.
    checkpoint_folder = (
        Folder(spark, warehouse_dir)
        / "streams"
        / f"{stream_name}-{Warehouse(spark, warehouse_dir).first_batch_number}"
    )
    writer = stream_df.writeStream.foreachBatch(process_micro_batch).option(
        "checkpointLocation", checkpoint_folder.path
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
