"""Test that a constraint violation rejects the entire batch. The invalid rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, measure_shuffle_write, write_source
from tests.tiny_shop import TINY_SHOP
from tillhouse.model.schema import (
    CALENDAR_TABLE,
    CHANNEL,
    CUSTOMER,
    DELIVERIES,
    ORDERS,
    SALES,
)
from tillhouse.plans.partial import build_mart
from tillhouse.warehouse import gate
from tillhouse.warehouse.facts import append_facts
from tillhouse.warehouse.gate import CheckedBatch, ConstraintError
from tillhouse.warehouse.store import INCREMENTAL, Warehouse


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    source_dir = write_source(tmp_path_factory.mktemp("raw"), **TINY_SHOP)
    return build_mart(
        spark,
        source_dir,
        [CUSTOMER, CHANNEL],
        [SALES, ORDERS, DELIVERIES],
        calendar=True,
    )


def make_row_variants(df, *overrides):
    """Union one modified copy of ``df`` per override. Each override maps column names to SQL expressions."""
    result_df, *variant_dfs = (
        df.withColumns({name: F.expr(sql) for name, sql in override.items()})
        for override in overrides
    )
    for variant_df in variant_dfs:
        result_df = result_df.union(variant_df)
    return result_df.to(df.schema)


def test_reports_every_violation_type_and_publishes_nothing(spark, mart):
    sale_df = mart.read(SALES.table).filter("transaction_id = 'T1'").drop(SALES.key)
    delivery_df = (
        mart.read(DELIVERIES.table).filter("delivery_id = 'D1'").drop(DELIVERIES.key)
    )
    customer_df = mart.read(CUSTOMER.table).filter("customer_id = 'C1'")
    tables_before = Warehouse(spark, mart.root.path).tables
    with pytest.raises(ConstraintError) as exc_info, CheckedBatch(
        spark, mart.root.path, INCREMENTAL
    ) as batch:
        append_facts(
            batch,
            SALES,
            make_row_variants(
                sale_df,
                {},
                {"transaction_id": "'twice'"},
                {"transaction_id": "'twice'"},
                {"transaction_id": "'sound'"},
                {"transaction_id": "NULL"},
                {"transaction_id": "'a'", "net_sales": "NULL"},
                {"transaction_id": "'b'", "date_key": "19991231"},
                {"transaction_id": "'c'", "channel_key": "-1"},
            ),
        )
        append_facts(
            batch,
            DELIVERIES,
            make_row_variants(
                delivery_df, {"delivery_id": "'a'", "online_order_key": "-1"}
            ),
        )
        batch.append(
            CUSTOMER.table,
            make_row_variants(
                customer_df, {"customer_key": "9"}, {"customer_id": "'new'"}
            ),
            CUSTOMER.key,
        )
        batch.append(CALENDAR_TABLE, mart.read(CALENDAR_TABLE).limit(1))

    assert sorted(str(exc_info.value).split("; ")) == [
        f"{violation} 1 times"
        for violation in (
            "dim_customer.customer_id fails unique",
            "dim_customer.customer_id+effective_start_date_key fails unique",
            "dim_customer.customer_key fails unique",
            "dim_date.date_key fails unique",
            "fact_delivery_performance.online_order_key fails reference",
            "fact_sales.channel_key fails reference",
            "fact_sales.date_key fails reference",
            "fact_sales.net_sales fails not_null",
            "fact_sales.transaction_id fails not_null",
        )
    ] + ["fact_sales.transaction_id fails unique 2 times"]
    warehouse_after = Warehouse(spark, mart.root.path)
    assert warehouse_after.tables == tables_before
    assert collect_sorted_rows(
        warehouse_after.records.last_batch(), "batch_id", "status"
    ) == [(batch.id, "FAILED")]


def test_rejects_foreign_key_in_dimension_key_gap_then_accepts_valid_batch(spark, mart):
    def load_batch(channel_key):
        with CheckedBatch(spark, mart.root.path, INCREMENTAL) as batch:
            channel_df = make_row_variants(
                mart.read(CHANNEL.table).limit(1),
                {"channel_key": "50", "channel_id": "'far'"},
            )
            batch.append(CHANNEL.table, channel_df, CHANNEL.key)
            sale_df = mart.read(SALES.table).limit(1).drop(SALES.key)
            append_facts(
                batch,
                SALES,
                make_row_variants(
                    sale_df, {"transaction_id": "'new'", "channel_key": channel_key}
                ),
            )

    with pytest.raises(ConstraintError, match="fact_sales.channel_key fails reference"):
        load_batch("49")
    load_batch("50")
    assert (
        Warehouse(spark, mart.root.path).row_count(SALES.table)
        == mart.row_count(SALES.table) + 1
    )


def test_check_result_is_cached_until_star_schema_table_changes(
    spark, mart, monkeypatch
):
    with pytest.raises(ConstraintError, match="dim_date.date_key fails unique"):
        with CheckedBatch(spark, mart.root.path, INCREMENTAL) as batch:
            batch.check()
            batch.append("notes", spark.range(1))
            with monkeypatch.context() as patch:
                patch.setattr(
                    gate,
                    "violations",
                    lambda batch: pytest.fail("the same rows were checked twice"),
                )
                batch.check()
            batch.append(CALENDAR_TABLE, mart.read(CALENDAR_TABLE).limit(1))


def test_rejects_duplicate_fact_surrogate_keys_within_batch(spark, mart):
    with pytest.raises(
        ConstraintError, match="^fact_sales.sales_key fails unique 2 times$"
    ):
        with CheckedBatch(spark, mart.root.path, INCREMENTAL) as batch:
            next_key = str(batch.last_key(SALES.table) + 1)
            overrides = [
                {"transaction_id": f"'{transaction_id}'", SALES.key: next_key}
                for transaction_id in "xyz"
            ]
            batch.append(
                SALES.table,
                make_row_variants(mart.read(SALES.table).limit(1), *overrides),
                SALES.key,
            )


def test_detects_duplicate_ids_without_shuffling_all_ids(as_if_large, tmp_path):
    def create_sales_df(start, end, id_expr="id"):
        required_exprs = [f"1 AS {column}" for column in SALES.required]
        return as_if_large.range(start, end, numPartitions=2).selectExpr(
            f"string({id_expr}) AS transaction_id",
            "date '2025-01-02' AS transaction_date",
            *required_exprs,
        )

    with CheckedBatch(as_if_large, str(tmp_path), INCREMENTAL) as batch:
        append_facts(batch, SALES, create_sales_df(0, 10_000))
    with pytest.raises(
        ConstraintError, match="^fact_sales.transaction_id fails unique 7 times$"
    ):
        with CheckedBatch(as_if_large, str(tmp_path), INCREMENTAL) as batch:
            append_facts(
                batch, SALES, create_sales_df(9997, 20_000, "least(id, 19995)")
            )
            shuffle_records, _ = measure_shuffle_write(
                as_if_large, lambda: gate.violations(batch)
            )
    assert 0 < shuffle_records < 1000


def test_detects_duplicate_id_when_append_bypasses_id_table(spark, mart):
    with pytest.raises(
        ConstraintError, match="^fact_sales.transaction_id fails unique 1 times$"
    ):
        with CheckedBatch(spark, mart.root.path, INCREMENTAL) as batch:
            duplicate_df = make_row_variants(
                mart.read(SALES.table).limit(1),
                {SALES.key: str(batch.last_key(SALES.table) + 1)},
            )
            batch.append(SALES.table, duplicate_df, SALES.key)
