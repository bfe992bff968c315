"""Maintenance jobs for a frequently loaded warehouse."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.session import map_concurrently
from tillhouse.warehouse.store import (
    INCREMENTAL,
    SMALL_FOLDER_ROWS,
    Batch,
    Warehouse,
    WarehouseError,
)


def compact_warehouse(
    spark: SparkSession, warehouse_dir: str, small_below: int = SMALL_FOLDER_ROWS
) -> Warehouse:
    """Compact the small folders that frequent loads create in each table. Row data and large folders are unchanged."""
    if not Warehouse(spark, warehouse_dir).exists:
        raise WarehouseError(f"there is no warehouse at {warehouse_dir}")
    with Batch(spark, warehouse_dir, INCREMENTAL, source="compaction") as batch:
        map_concurrently(
            spark, list(batch.tables), lambda table: batch.compact(table, small_below)
        )
    return batch
