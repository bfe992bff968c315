"""Read and write bucketed files, so that Spark can join on the bucket key without a shuffle.

Spark gets bucketing metadata only from its catalog. The tables registered here are external and short-lived:
dropping one does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import PARQUET_OPTIONS, Folder

# Folders are named as Hive-style partitions of this column, so Spark can read any subset of them as one table.
FOLDER_COLUMN = "part"

# A row's position is unique within a single write. A block is up to 2^16 consecutive rows from one task.
PLACE, BLOCK = "_place", "_block"
# Allows a shuffle-free join on block and position even though the data is bucketed by block only.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Lets a task write its block or month files concurrently. It falls back to sorting only above this limit.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 32}


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add row positions before a write. Bucketing by ``BLOCK`` needs no shuffle and at most one file per block."""
    return with_block_ids(
        df.selectExpr("*", f"monotonically_increasing_id() AS {PLACE}")
    )


def with_block_ids(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{PLACE} >> 16 AS {BLOCK}")


def write_bucketed(df: DataFrame, folder: Folder, key: str, buckets: int) -> None:
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.options(**PARQUET_OPTIONS).bucketBy(buckets, key)
        if key != BLOCK:
            writer = writer.sortBy(key)
        writer.saveAsTable(table_name, "parquet", path=folder.qualified_path())


@contextmanager
def read_bucketed(
    root: Folder, folders: Iterable[str], schema: str, key: str, buckets: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame over ``folders`` written by ``write_bucketed`` under ``root``. Valid only within the context."""
    partition_specs = " ".join(
        f"PARTITION ({FOLDER_COLUMN} = '{folder.partition('=')[2]}')"
        for folder in folders
    )
    location = root.qualified_path().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(root.spark) as table_name:
        root.spark.sql(
            f"""
            CREATE TABLE {table_name} ({schema}, {FOLDER_COLUMN} string) USING parquet
            PARTITIONED BY ({FOLDER_COLUMN}) CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"""
        )
        if partition_specs:
            root.spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}")
        yield root.spark.table(table_name).drop(FOLDER_COLUMN)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillhouse_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
