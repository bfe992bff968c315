"""Standalone staging jobs for previewing which rows a load would accept.

Each job processes a full raw table in one batch. It overwrites the corresponding staging table in
``warehouse_dir``, which defaults to a scratch warehouse, and leaves all other tables unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.exact import cast_decimals_to_double
from tillhouse.model import feeds
from tillhouse.model.feeds import Feed
from tillhouse.model.staging import stage
from tillhouse.operators.frames import union_all
from tillhouse.plans.load import open_batch
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import scratch_folder
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import EXTRACT_DATE, ROW_ID


def stage_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and validate raw sales. Later rows for a transaction id are duplicates, even if the first is invalid."""
    return _stage_feed(spark, source_dir, warehouse_dir, feeds.SALES)


def stage_online_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and validate raw online orders. An order resent with a later status is flagged as a duplicate."""
    return _stage_feed(spark, source_dir, warehouse_dir, feeds.ONLINE_ORDERS)


def stage_inventory(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and validate raw inventory snapshots. Quantities that do not reconcile are not a validation error."""
    return _stage_feed(spark, source_dir, warehouse_dir, feeds.INVENTORY)


def stage_deliveries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and validate raw deliveries. Checking that the order exists is deferred to the fact load."""
    return _stage_feed(spark, source_dir, warehouse_dir, feeds.DELIVERIES)


def stage_purchase_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and validate raw purchase orders. Receipt dates are nullable."""
    return _stage_feed(spark, source_dir, warehouse_dir, feeds.PURCHASE_ORDERS)


def stage_master_data(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage all master tables and return the validation result for each row."""
    staged_dfs = stage_tables(
        RawSource(spark, source_dir), feeds.MASTER_FEEDS, warehouse_dir
    )
    return union_all(
        df.selectExpr(
            f"'{feed.raw.name}' AS source_table",
            ROW_ID,
            f"{feed.id_column} AS source_id",
            "is_valid",
            "error_reason",
        )
        for feed, df in staged_dfs.items()
    )


def _stage_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, feed: Feed
) -> DataFrame:
    staged_dfs = stage_tables(RawSource(spark, source_dir), [feed], warehouse_dir)
    return cast_decimals_to_double(staged_dfs[feed].drop(EXTRACT_DATE))


def stage_tables(
    source: RawSource, requested_feeds: Sequence[Feed], warehouse_dir: str | None = None
) -> dict[Feed, DataFrame]:
    """Overwrite the staging tables of the ``requested_feeds`` available in the source, and return them as stored."""

    def write_staging_table(feed: Feed) -> None:
        batch.replace(feed.staging_table, stage(source.read(feed.raw), feed))

    available_feeds = [feed for feed in requested_feeds if source.offers(feed.raw)]
    with open_batch(
        source,
        warehouse_dir or scratch_folder(source.spark, "staging").path,
        incremental=True,
    ) as batch:
        map_concurrently(batch.spark, available_feeds, write_staging_table)
    return {feed: batch.read(feed.staging_table) for feed in available_feeds}
