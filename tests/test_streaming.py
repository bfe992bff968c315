"""Test that streaming jobs match batch results despite restarts and micro-batch replays."""

import itertools
import time
from pathlib import Path

import pyarrow.parquet
import pytest

from tests.odd_rows import EXTRACT_DATES, generate_dirty_rows
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    get_reference_rows,
    build_raw_arrow_table,
    collect_sorted_rows,
)
from tillhouse.model.schema import CHANNEL, INVENTORY, SALES
from tillhouse.plans.load import load_warehouse
from tillhouse.plans.partial import build_mart
from tillhouse.quality.constraints import key_checks
from tillhouse.sources.tables import (
    RAW_CUSTOMERS,
    RAW_DELIVERIES,
    RAW_INVENTORY,
    RAW_ONLINE_ORDERS,
    RAW_SALES,
)
from tillhouse.streaming import jobs
from tillhouse.streaming.state import RunningSummary
from tillhouse.warehouse.store import INCREMENTAL, Batch, Warehouse, WarehouseError

VALID_SALE = dict(
    transaction_date="2025-01-02", quantity="1", gross_sale="2", sales_cost="1"
)


def make_micro_batches(table, *split_indices):
    """Sort the table's dirty rows by source row ID and split them at the given indices."""
    rows = sorted(
        generate_dirty_rows()[table.name], key=lambda row: row["source_row_id"]
    )
    return [
        rows[start:end]
        for start, end in itertools.pairwise([0, *split_indices, len(rows)])
    ]


def write_to_inbox(inbox: Path, table, rows) -> str:
    inbox.mkdir(exist_ok=True)
    pyarrow.parquet.write_table(
        build_raw_arrow_table(table, rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )
    return str(inbox)


def group_rows(rows, *keys):
    grouped = {}
    for row in rows:
        grouped.setdefault(tuple(row[key] for key in keys), []).append(row)
    return grouped


def total(rows, column):
    return float(sum(row[column] for row in rows))


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def test_sales_stream_requires_dimensions_and_preserves_referential_integrity(
    spark, empty_source, tmp_path, warehouse_dir
):
    inbox = write_to_inbox(
        tmp_path / "inbox", RAW_SALES, [VALID_SALE | dict(transaction_id="t")]
    )
    with pytest.raises(WarehouseError, match="lacks dim_store"):
        jobs.start_sales_load(spark, inbox, warehouse_dir)
    load_warehouse(spark, empty_source, warehouse_dir)
    jobs.start_sales_load(spark, inbox, warehouse_dir).awaitTermination()
    check_results = collect_sorted_rows(
        key_checks(spark, warehouse_dir), "table_name", "column_name", "table_rows"
    )
    assert ("fact_sales", "date_key", 1) in check_results


def test_missing_or_rejected_id_is_flagged_as_duplicate_in_later_micro_batches(
    spark, empty_source, tmp_path, warehouse_dir
):
    build_mart(spark, empty_source, SALES.dimensions, mart_dir=warehouse_dir)
    for first_id, quantity in ((1, "-1"), (3, "1")):
        rows = [
            VALID_SALE | dict(source_row_id=first_id),
            VALID_SALE
            | dict(source_row_id=first_id + 1, transaction_id="t", quantity=quantity),
        ]
        inbox = write_to_inbox(tmp_path / "inbox", RAW_SALES, rows)
        time.sleep(0.05)
    jobs.start_sales_load(spark, inbox, warehouse_dir, max_bytes=1).awaitTermination()
    assert Warehouse(spark, warehouse_dir).bookmarks["sales_load"] == 1
    assert collect_sorted_rows(
        Warehouse(spark, warehouse_dir).read(jobs.SALES_QUARANTINE),
        "source_row_id",
        "error_reason",
    ) == [
        (1, "missing transaction_id;"),
        (2, "invalid quantity;"),
        (3, "missing transaction_id; duplicate transaction_id;"),
        (4, "duplicate transaction_id;"),
    ]


@pytest.mark.parametrize(
    "batches", [[EXTRACT_DATES], [EXTRACT_DATES[:1], EXTRACT_DATES[1:]]]
)
def test_customer_history(spark, odd_source, tmp_path, warehouse_dir, batches):
    for extract_dates in batches:
        rows = [
            row
            for row in generate_dirty_rows()[RAW_CUSTOMERS.name]
            if row["extract_date"] in extract_dates
        ]
        inbox = write_to_inbox(tmp_path / "inbox", RAW_CUSTOMERS, rows)
        jobs.start_customer_history(spark, inbox, warehouse_dir).awaitTermination()
    assert_matches_reference(
        jobs.customer_versions(spark, warehouse_dir), odd_source, "customer_versions"
    )


def test_daily_channel_sales(spark, odd_source, tmp_path, warehouse_dir):
    build_mart(spark, odd_source, [CHANNEL], mart_dir=warehouse_dir)
    for rows in make_micro_batches(RAW_SALES, 3, 200):
        inbox = write_to_inbox(tmp_path / "inbox", RAW_SALES, rows)
        jobs.start_daily_channel_sales(spark, inbox, warehouse_dir).awaitTermination()
    assert_same_rows(
        jobs.daily_channel_sales(spark, warehouse_dir).collect(),
        [
            (*key, len(sales), total(sales, "net_sales"), total(sales, "gross_profit"))
            for key, sales in group_rows(
                get_reference_rows(odd_source, "flat_sales"),
                "full_date",
                "channel_name",
            ).items()
        ],
    )


def test_stock_position(spark, odd_source, tmp_path, warehouse_dir):
    build_mart(spark, odd_source, INVENTORY.dimensions, mart_dir=warehouse_dir)
    for rows in make_micro_batches(RAW_INVENTORY, 20, 150):
        inbox = write_to_inbox(tmp_path / "inbox", RAW_INVENTORY, rows)
        jobs.start_stock_position(spark, inbox, warehouse_dir).awaitTermination()

    expected = []
    for key, snapshots in group_rows(
        get_reference_rows(odd_source, "shelf_counts"), "store_id", "product_id"
    ).items():
        latest = max(snapshots, key=lambda row: row["turn"])
        position = (
            latest["inventory_record_id"],
            latest["full_date"],
            float(latest["closing_stock"]),
        )
        expected.append(
            (*key, *position, len(snapshots), total(snapshots, "stock_loss"))
        )
    assert_same_rows(jobs.stock_positions(spark, warehouse_dir).collect(), expected)


def test_running_summary_upserts_keep_row_count_bounded(spark, warehouse_dir):
    summary = RunningSummary("counts", ("id",), {"seen": "sum"})
    for _ in range(8):
        with Batch(spark, warehouse_dir, INCREMENTAL) as batch:
            summary.upsert(batch, spark.range(10).selectExpr("id", "1 AS seen"))
        assert batch.row_count("counts") <= 30
    assert collect_sorted_rows(summary.read(batch)) == [(key, 8) for key in range(10)]
