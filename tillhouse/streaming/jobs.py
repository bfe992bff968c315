"""Streaming jobs, and functions that read their current results.

Each job produces the same result as the batch logic applied to all rows received so far, regardless of micro-batch
boundaries or restarts. It uses the warehouse's dimensions as of processing time. If ``every`` is set, the job polls
its input directory at that interval; otherwise it processes the available files and stops. ``max_bytes`` limits the
micro-batch size. Only one job may write to a warehouse at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import date_key
from tillhouse.functions.cleaning import ColumnKind, parse_columns
from tillhouse.functions.exact import cast_decimals_to_double
from tillhouse.model.feeds import Feed
from tillhouse.model.schema import (
    CHANNEL,
    CUSTOMER,
    DELIVERIES,
    INVENTORY,
    ORDERS,
    SALES,
    UNKNOWN_KEY,
)
from tillhouse.model.staging import filter_valid, valid_rows
from tillhouse.model.transform import UNKNOWN, transform
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import KeyScan, lookup
from tillhouse.operators.versions import START, VERSION_COLUMNS
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import materialise
from tillhouse.sources.tables import EXTRACT_DATE, ROW_ID
from tillhouse.streaming.runner import read_inbox_stream, start_loading
from tillhouse.streaming.state import RunningSummary, stage_micro_batch
from tillhouse.warehouse.dimensions import load_calendar, load_dimension
from tillhouse.warehouse.facts import resolve_dimension_keys, load_fact, member_keys
from tillhouse.warehouse.logs import log_issues, staging_issues
from tillhouse.warehouse.store import Batch, Warehouse

SALES_QUARANTINE = "quarantine_sales"

DAILY_CHANNEL_SALES = RunningSummary(
    "daily_channel_sales",
    ("transaction_date", "channel_name"),
    {"transactions": "sum", "net_sales": "sum", "gross_profit": "sum"},
)
ORDER_PROGRESS = RunningSummary(
    "order_progress",
    ("online_order_id",),
    {
        "order_date": "max",
        "deliveries": "sum",
        "late_deliveries": "sum",
        "last_delivery_date": "max",
    },
)
STOCK_POSITIONS = RunningSummary(
    "stock_positions",
    ("store_id", "product_id"),
    {"latest": "max", "records": "sum", "total_stock_loss": "sum"},
)


def start_sales_load(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Append valid sales to the sales fact table as they arrive, and quarantine rejected rows with their reasons.

    New dates are added to the date dimension. Raises ``WarehouseError`` if a required dimension is missing.
    """
    stream_name, feed = "sales_load", SALES.feed
    Warehouse(spark, warehouse_dir).require(
        dimension.table
        for dimension in SALES.dimensions
        if not dimension.feed.raw.optional
    )

    def load_batch(batch: Batch, raw_df: DataFrame) -> None:
        batch.replace(
            feed.staging_table, stage_micro_batch(batch, stream_name, feed, raw_df)
        )
        staged_df = batch.read(feed.staging_table)
        batch.append(SALES_QUARANTINE, batch.stamped(staged_df.filter("is_valid = 0")))
        sales_df = transform(filter_valid(staged_df), feed)
        load_calendar(batch, lambda _: sales_df, [feed])
        log_issues(
            batch, [staging_issues(staged_df, feed), load_fact(batch, SALES, sales_df)]
        )

    return start_loading(
        read_inbox_stream(spark, inbox_dir, feed.raw, max_bytes),
        warehouse_dir,
        stream_name,
        load_batch,
        every,
    )


def start_customer_history(
    spark: SparkSession, inbox_dir: str, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the customer dimension's SCD Type 2 history from incoming extracts.

    Each extract must arrive atomically; several may arrive together.
    """
    feed = CUSTOMER.feed

    def load_batch(batch: Batch, raw_df: DataFrame) -> None:
        customers_df = materialise(
            transform(valid_rows(raw_df, feed, apart=[EXTRACT_DATE]), feed), "sightings"
        )
        extract_dates = sorted(
            day for (day,) in customers_df.select(EXTRACT_DATE).distinct().collect()
        )
        load_dimension(
            batch,
            CUSTOMER,
            customers_df.withColumn(START, date_key(EXTRACT_DATE)),
            extract_dates,
        )
        load_calendar(batch, lambda _: customers_df, [feed])

    return start_loading(
        read_inbox_stream(spark, inbox_dir, feed.raw),
        warehouse_dir,
        "customer_history",
        load_batch,
        every,
    )


def customer_versions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return every stored version of each customer's profile."""
    return (
        Warehouse(spark, warehouse_dir)
        .read(CUSTOMER.table)
        .selectExpr(*CUSTOMER.columns, *VERSION_COLUMNS)
    )


def start_daily_channel_sales(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Maintain sales totals per day and channel. Late-arriving sales update their original date, with no cutoff."""
    stream_name = DAILY_CHANNEL_SALES.table

    def load_batch(batch: Batch, raw_df: DataFrame) -> None:
        channels_df = batch.read(CHANNEL.table).select("channel_id", "channel_name")
        sales_df = lookup(
            _prepare_new_facts(batch, stream_name, SALES.feed, raw_df),
            channels_df,
            "channel_id",
            ROW_ID,
            key_scan=_make_key_scan(raw_df),
        )
        DAILY_CHANNEL_SALES.upsert(
            batch,
            sales_df.fillna({"channel_name": UNKNOWN}).withColumn(
                "transactions", F.lit(1)
            ),
        )

    return start_loading(
        read_inbox_stream(spark, inbox_dir, SALES.feed.raw, max_bytes),
        warehouse_dir,
        stream_name,
        load_batch,
        every,
    )


def daily_channel_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the current transaction count, net sales and gross profit by day and channel name."""
    return cast_decimals_to_double(
        DAILY_CHANNEL_SALES.read(Warehouse(spark, warehouse_dir))
    )


def start_order_delivery_match(
    spark: SparkSession,
    orders_inbox_dir: str,
    deliveries_inbox_dir: str,
    warehouse_dir: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Match orders to deliveries from two input streams, regardless of arrival order.

    Both streams upsert into one row per order id. Deliveries that arrive before their order are retained
    indefinitely, with a null order date until it arrives.
    """
    stream_name = ORDER_PROGRESS.table
    inbox_dirs = {ORDERS.feed: orders_inbox_dir, DELIVERIES.feed: deliveries_inbox_dir}
    stream_df = union_all(
        read_inbox_stream(spark, inbox_dir, feed.raw, max_bytes).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed, inbox_dir in inbox_dirs.items()
    )

    def load_batch(batch: Batch, combined_df: DataFrame) -> None:
        def prepare_feed(feed: Feed) -> DataFrame:
            raw_df = combined_df.filter(F.col("feed") == feed.name).selectExpr(
                ROW_ID, EXTRACT_DATE, *feed.raw.kinds
            )
            return _prepare_new_facts(batch, stream_name, feed, raw_df)

        orders_df, deliveries_df = map_concurrently(spark, inbox_dirs, prepare_feed)
        ORDER_PROGRESS.upsert(
            batch,
            union_all(
                [
                    orders_df.selectExpr(
                        "online_order_id",
                        "order_date",
                        "0 AS deliveries",
                        "0 AS late_deliveries",
                    ),
                    deliveries_df.selectExpr(
                        "online_order_id",
                        "1 AS deliveries",
                        "1 - on_time_flag AS late_deliveries",
                        "actual_delivery_date AS last_delivery_date",
                    ),
                ]
            ),
        )

    return start_loading(stream_df, warehouse_dir, stream_name, load_batch, every)


def order_deliveries(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each received order with its delivery counts and the days from order to latest delivery."""
    orders_df = ORDER_PROGRESS.read(Warehouse(spark, warehouse_dir)).filter(
        "order_date IS NOT NULL"
    )
    return orders_df.withColumn(
        "days_to_complete", F.datediff("last_delivery_date", "order_date")
    )


def start_stock_position(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Maintain the latest inventory snapshot per known store and product. Late-arriving older ones never replace it."""
    stream_name = STOCK_POSITIONS.table

    def load_batch(batch: Batch, raw_df: DataFrame) -> None:
        batch.require(dimension.table for dimension in INVENTORY.dimensions)
        inventory_df = resolve_dimension_keys(
            _prepare_new_facts(batch, stream_name, INVENTORY.feed, raw_df),
            member_keys(batch, INVENTORY),
            _make_key_scan(raw_df),
        )
        matched_df = inventory_df.filter(
            f"store_key != {UNKNOWN_KEY} AND product_key != {UNKNOWN_KEY}"
        )
        STOCK_POSITIONS.upsert(
            batch,
            matched_df.selectExpr(
                "store_id",
                "product_id",
                "struct(snapshot_date, inventory_record_id, closing_stock) AS latest",
                "1 AS records",
                "stock_loss AS total_stock_loss",
            ),
        )

    return start_loading(
        read_inbox_stream(spark, inbox_dir, INVENTORY.feed.raw, max_bytes),
        warehouse_dir,
        stream_name,
        load_batch,
        every,
    )


def stock_positions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the latest inventory snapshot, record count and total stock loss for each store and product."""
    return cast_decimals_to_double(
        STOCK_POSITIONS.read(Warehouse(spark, warehouse_dir)).select(
            "store_id",
            "product_id",
            "latest.inventory_record_id",
            "latest.snapshot_date",
            "latest.closing_stock",
            "records",
            "total_stock_loss",
        )
    )


def _prepare_new_facts(
    batch: Batch, stream_name: str, feed: Feed, raw_df: DataFrame
) -> DataFrame:
    return transform(
        filter_valid(stage_micro_batch(batch, stream_name, feed, raw_df)), feed
    )


def _make_key_scan(raw_df: DataFrame) -> KeyScan:
    return lambda column: parse_columns(raw_df, {column: ColumnKind.ID})
