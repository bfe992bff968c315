"""Tests of warehouse behaviour across multiple loads, using small datasets that are easy to verify by hand."""

import datetime

import pyarrow.parquet
import pytest

from tests.support import (
    get_reference_rows,
    collect_sorted_rows,
    settings,
    write_source,
)
from tillhouse.model.schema import CUSTOMER, SALES
from tillhouse.operators.frames import literal_rows
from tillhouse.plans.load import (
    load_new_extracts,
    load_warehouse,
    open_batch,
    star_tables,
)
from tillhouse.plans.partial import load_tables
from tillhouse.quality.constraints import constraint_checks, key_checks
from tillhouse.quality.reconciliation import load_reconciliation
from tillhouse.sources.raw import RawSource
from tillhouse.warehouse.logs import ERROR_LOG, ISSUE_LOG
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.value_map import (
    VALUE_MAP_TABLE,
    VALUE_MAP_SCHEMA,
    extend_value_map,
)

MARCH = datetime.date(2025, 3, 3)
JULY = datetime.date(2025, 7, 7)


def make_sale(transaction_id, **overrides):
    return (
        dict(
            transaction_id=transaction_id,
            transaction_date="2025-01-02",
            quantity="1",
            gross_sale="10",
            sales_cost="4",
        )
        | overrides
    )


@pytest.fixture
def merge_customers(spark, tmp_path):
    """Provide a function that loads one customer on a given day in January 2025 and returns their version history."""

    def merge(day, **attributes):
        rows = (
            [dict(customer_id="c1", birth_year="1990") | attributes]
            if attributes
            else []
        )
        source = RawSource(spark, write_source(tmp_path / "raw", raw_customers=rows))
        with open_batch(
            source, str(tmp_path / "warehouse"), True, datetime.date(2025, 1, day)
        ) as batch:
            load_tables(batch, source, [CUSTOMER], [])
        return collect_sorted_rows(
            batch.read(CUSTOMER.table).filter("customer_id = 'C1'"),
            "customer_key",
            "city",
            "effective_start_date_key % 100",
            "effective_end_date_key % 100",
            "is_current",
        )

    return merge


def test_scd2_creates_version_only_for_tracked_changes(merge_customers):
    initial_versions = merge_customers(1, city="Ayr")
    assert initial_versions == [(1, "Ayr", 1, None, 1)]
    assert merge_customers(2, city=" Ayr ", join_date="2020-01-01") == initial_versions
    assert merge_customers(3) == initial_versions
    assert merge_customers(4, city="Bath", birth_year="1800") == initial_versions
    assert merge_customers(5, city="Bath") == [
        (1, "Ayr", 1, 5, 0),
        (2, "Bath", 5, None, 1),
    ]
    assert merge_customers(6, city="Ayr")[1:] == [
        (2, "Bath", 5, 6, 0),
        (3, "Ayr", 6, None, 1),
    ]


def test_scd2_preserves_history_files_and_rewrites_current_files_only_on_change(
    spark, merge_customers, tmp_path
):
    def merge_and_list_files(day, city):
        merge_customers(day, city=city)
        return set(
            Warehouse(spark, str(tmp_path / "warehouse"))
            .read(CUSTOMER.table)
            .inputFiles()
        )

    _, changed, unchanged, changed_again = map(
        merge_and_list_files, (1, 2, 3, 4), ("Ayr", "Bath", "Bath", "Cork")
    )
    assert unchanged == changed
    assert changed_again > {file for file in changed if "is_current=0" in file} != set()


def test_scd2_applies_same_day_change_in_place_and_ignores_stale_extract(
    merge_customers,
):
    merge_customers(5, city="Ayr")
    assert merge_customers(5, city="Bath") == [(1, "Bath", 5, None, 1)]
    assert merge_customers(4, city="Cork") == [(1, "Bath", 5, None, 1)]


def test_small_batch_upserts_only_affected_rows_in_large_dimension(spark, tmp_path):
    def merge(run_date, customer_numbers, city):
        rows = [
            dict(customer_id=f"c{number}", birth_year="1990", city=city)
            for number in customer_numbers
        ]
        source = RawSource(spark, write_source(tmp_path / "raw", raw_customers=rows))
        with open_batch(source, str(tmp_path / "warehouse"), True, run_date) as batch:
            load_tables(batch, source, [CUSTOMER], [])
        return batch.read(CUSTOMER.table)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        merge(datetime.date(2025, 1, 1), range(5000), "Ayr")
        versions_df = merge(JULY, [7, 5000], "Bath")
    assert collect_sorted_rows(versions_df.groupBy("city", "is_current").count()) == [
        ("Ayr", 0, 1),
        ("Ayr", 1, 4999),
        ("Bath", 1, 2),
        ("Unknown", 1, 1),
    ]
    assert collect_sorted_rows(versions_df, "customer_key") == [
        (key,) for key in range(5003)
    ]


@pytest.fixture(scope="module")
def full_warehouse(spark, tmp_path_factory):
    """Build a warehouse with both optional dimensions, extending the value map before the rebuild."""
    base_dir = tmp_path_factory.mktemp("full")
    purchase = dict(
        purchase_order_date="2025-01-02",
        ordered_qty="3",
        received_qty="2",
        purchase_amount="9",
    )
    source_dir = write_source(
        base_dir / "raw",
        raw_channels=[dict(channel_id="w1", channel_name=" WEB shop")],
        raw_payment_methods=[
            dict(payment_method_id="p1", payment_type="Card "),
            dict(payment_method_id="P1"),
        ],
        raw_distribution_centers=[
            dict(distribution_center_id="d1", state="vic", warehouse_area_sqm="90"),
            dict(distribution_center_id="d2", warehouse_area_sqm="-1"),
        ],
        raw_sales_transactions=[
            make_sale("t1", payment_method_id="P1", channel_id="W1"),
            make_sale("t2", payment_method_id="p9"),
        ],
        raw_purchase_orders=[
            purchase
            | dict(purchase_order_id=f"o{number}", distribution_center_id=f"D{number}")
            for number in (1, 2)
        ],
    )
    mappings = [
        ("channel_name", "Web Shop ", "eCommerce"),
        ("channel_name", "store", "Shop"),
    ]
    for _ in range(2):
        extend_value_map(
            spark,
            str(base_dir / "warehouse"),
            literal_rows(spark, mappings, VALUE_MAP_SCHEMA),
        )
    return load_warehouse(spark, source_dir, str(base_dir / "warehouse"))


def test_full_rebuild_leaves_no_pending_extracts(spark, full_warehouse):
    assert (
        load_new_extracts(spark, full_warehouse.source, full_warehouse.root.path) == []
    )


def test_error_log_matches_issue_log(full_warehouse):
    issues = collect_sorted_rows(
        full_warehouse.read(ISSUE_LOG),
        "batch_id",
        "source_id",
        "issue_code",
        "issue_message",
    )
    assert (
        collect_sorted_rows(
            full_warehouse.read(ERROR_LOG),
            "batch_id",
            "source_id",
            "error_type",
            "error_description",
        )
        == issues
    )
    assert {issue[0] for issue in issues} == {full_warehouse.id}


def test_added_value_mappings_are_deduplicated_and_applied_on_load(
    spark, full_warehouse
):
    mappings = collect_sorted_rows(full_warehouse.read(VALUE_MAP_TABLE))
    assert len(mappings) == 40 and ("channel_name", "store", "Store") in mappings
    assert collect_sorted_rows(
        full_warehouse.read("dim_channel").filter("channel_id = 'W1'"),
        "channel_name",
        "channel_type",
    ) == [("eCommerce", "Digital / Online")]


def test_valid_load_passes_all_key_checks(spark, odd_source):
    report_df = key_checks(spark, odd_source)
    assert collect_sorted_rows(
        report_df.groupBy("check_type", "violations").count()
    ) == [
        ("has_current", 0, 4),
        ("not_null", 0, 20),
        ("reference", 0, 28),
        ("unique", 0, 24),
    ]
    expected_counts = [
        tuple(row.values())
        for row in get_reference_rows(odd_source, "warehouse_rebuild")
    ]
    assert set(collect_sorted_rows(report_df, "table_name", "table_rows")) == {
        row for row in expected_counts if row[0][:4] != "trf_"
    }
