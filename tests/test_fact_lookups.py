"""Test surrogate key lookups for facts when dimensions are too large to broadcast. All rows are synthetic."""

import random

import pytest

from tests.support import collect_sorted_rows, measure_shuffle_write, write_source
from tests.tiny_shop import TINY_SHOP
from tillhouse.model.schema import CUSTOMER, PRODUCT, SALES
from tillhouse.plans.load import load_warehouse
from tillhouse.plans.partial import build_mart
from tillhouse.warehouse.facts import load_fact
from tillhouse.warehouse.store import INCREMENTAL, Batch, TableLayout, Warehouse

WIDE_SALES, CODE_BYTES = 300, 20_000
REFERENCED_CUSTOMER_IDS = ("c1", "c2", "c9", None)
REFERENCED_PRODUCT_IDS = ("p1", "p2", "p9")


@pytest.fixture
def wide_source(tmp_path) -> str:
    """Write a source whose sales have a ``payment_method_id`` long enough to dominate any shuffle that includes it."""
    rng = random.Random(1)
    base_sale = TINY_SHOP["raw_sales_transactions"][0]
    sales = [
        base_sale
        | dict(
            transaction_id=f"t{i}",
            payment_method_id=rng.randbytes(CODE_BYTES // 2).hex(),
            customer_id=REFERENCED_CUSTOMER_IDS[i % 4],
            product_id=REFERENCED_PRODUCT_IDS[i % 3],
        )
        for i in range(WIDE_SALES)
    ]
    return write_source(
        tmp_path / "raw", **TINY_SHOP | {"raw_sales_transactions": sales}
    )


def assert_foreign_keys_resolved(warehouse):
    sales_df = warehouse.read(SALES.table)
    assert not [
        name
        for table in warehouse.tables.values()
        for name in table.columns
        if name.startswith("_")
    ]
    for dimension in (CUSTOMER, PRODUCT):
        join_keys = [dimension.key, dimension.id_column]
        sales_df = sales_df.join(
            warehouse.read(dimension.table).select(join_keys), join_keys
        )
    assert collect_sorted_rows(
        sales_df, "source_row_id", "customer_id", "product_id"
    ) == [
        (
            i + 1,
            ("C1", "C2", "UNKNOWN", "UNKNOWN")[i % 4],
            ("P1", "P2", "UNKNOWN")[i % 3],
        )
        for i in range(WIDE_SALES)
    ]


def test_replayed_rows_produce_warnings_without_shuffling_full_dimension(
    as_if_large, tmp_path
):
    customers_df = as_if_large.range(20_000).selectExpr(
        "id AS customer_key", "string(id) AS customer_id", "1 AS is_current"
    )
    sales_df = as_if_large.range(3).selectExpr(
        "id AS source_row_id",
        "concat('T', id) AS transaction_id",
        "date '2025-01-02' AS transaction_date",
        "CASE id WHEN 0 THEN '7' WHEN 1 THEN 'nobody' END AS customer_id",
    )
    with Batch(as_if_large, str(tmp_path), INCREMENTAL) as batch:
        batch.append(
            CUSTOMER.table, customers_df, CUSTOMER.key, TableLayout(flag="is_current")
        )
        load_fact(batch, SALES, sales_df)
    with Batch(as_if_large, str(tmp_path), INCREMENTAL) as batch:
        warnings_df = load_fact(batch, SALES, sales_df)
        warning_rows = []
        shuffle_records, _ = measure_shuffle_write(
            as_if_large,
            lambda: warning_rows.extend(
                collect_sorted_rows(warnings_df, "source_id", "issue_message")
            ),
        )
    assert warning_rows == [
        ("T1", "customer_id not found;"),
        ("T2", "customer_id not found;"),
    ]
    assert batch.rows_added(SALES.table) == 0 and 0 < shuffle_records < 100


def test_load_warehouse_resolves_foreign_keys_without_shuffling_full_rows(
    as_if_large, wide_source, tmp_path
):
    location = str(tmp_path / "warehouse")
    _, shuffle_bytes = measure_shuffle_write(
        as_if_large, lambda: load_warehouse(as_if_large, wide_source, location)
    )
    assert (
        0 < shuffle_bytes < WIDE_SALES * CODE_BYTES * 1.5
    ), "only staging may shuffle the rows"
    assert_foreign_keys_resolved(Warehouse(as_if_large, location))


def test_build_mart_resolves_foreign_keys_without_shuffling_full_rows(
    as_if_large, wide_source, tmp_path
):
    location = str(tmp_path / "mart")
    tables = ([CUSTOMER, PRODUCT], [SALES])
    _, shuffle_bytes = measure_shuffle_write(
        as_if_large,
        lambda: build_mart(as_if_large, wide_source, *tables, mart_dir=location),
    )
    assert (
        0 < shuffle_bytes < WIDE_SALES * CODE_BYTES * 1.5
    ), "only staging may shuffle the rows"
    assert_foreign_keys_resolved(Warehouse(as_if_large, location))
