"""Jobs that build individual fact tables and their dimensions in a scratch mart and return the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.exact import cast_decimals_to_double
from tillhouse.model.schema import (
    CUSTOMER,
    DELIVERIES,
    FACTS,
    INVENTORY,
    ORDERS,
    PROCUREMENT,
    PRODUCT,
    SALES,
    STORE,
    Fact,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup
from tillhouse.operators.versions import START
from tillhouse.plans.partial import build_mart
from tillhouse.sources.tables import EXTRACT_DATE, ROW_ID


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load valid sales with profit measures. Unmatched dimension references map to the Unknown member."""
    return _rebuild_fact(
        spark,
        source_dir,
        SALES,
        "transaction_id",
        "date_key",
        "store_id",
        "product_id",
        "customer_id",
        "promotion_id",
        "payment_method_id",
        "channel_id",
        "quantity_sold",
        "unit_price",
        "total_sales_amount",
        "discount_amount",
        "net_sales",
        "sales_cost",
        "gross_profit",
        "gross_margin_pct",
        "discount_pct",
        "currency",
    )


def load_fact_online_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load valid online orders, linked to their customer, fulfilment center and channel."""
    return _rebuild_fact(
        spark,
        source_dir,
        ORDERS,
        "online_order_id",
        "order_date_key",
        "customer_id",
        "fulfilment_center_id",
        "channel_id",
        "item_count",
        "order_value",
        "delivery_fee",
        "total_order_value",
        "order_status",
        "fulfilled_flag",
    )


def load_fact_inventory_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load valid inventory snapshots, each reconciled against its stock movements, with variance and shrinkage."""
    return _rebuild_fact(
        spark,
        source_dir,
        INVENTORY,
        "inventory_record_id",
        "snapshot_date_key",
        "store_id",
        "product_id",
        "opening_stock",
        "stock_in",
        "stock_out",
        "stock_loss",
        "closing_stock",
        "calculated_closing_stock",
        "stock_variance",
        "stock_variance_abs",
        "shrinkage_rate",
    )


def load_fact_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load valid deliveries with delay measures. Deliveries without a loaded order are excluded."""
    return _rebuild_fact(
        spark,
        source_dir,
        DELIVERIES,
        "delivery_id",
        "online_order_id",
        "promised_date_key",
        "actual_date_key",
        "delivery_partner",
        "delivery_status",
        "delivery_time_minutes",
        "delay_minutes",
        "delay_hours",
        "on_time_flag",
        "order_accuracy_flag",
    )


def load_fact_procurement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load valid purchase orders, linked to supplier and product, with fill rate and receipt delay."""
    return _rebuild_fact(
        spark,
        source_dir,
        PROCUREMENT,
        "purchase_order_id",
        "purchase_order_date_key",
        "supplier_id",
        "distribution_center_id",
        "product_id",
        "ordered_qty",
        "received_qty",
        "fill_rate",
        "purchase_amount",
        "expected_receipt_date_key",
        "actual_receipt_date_key",
        "late_delivery_flag",
        "receipt_delay_days",
        "po_status",
    )


def _rebuild_fact(
    spark: SparkSession, source_dir: str, fact: Fact, *columns: str
) -> DataFrame:
    mart = build_mart(
        spark,
        source_dir,
        fact.dimensions,
        [fact.parent, fact] if fact.parent else [fact],
    )
    return cast_decimals_to_double(mart.read(fact.table).selectExpr(*columns))


def incremental_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all facts incrementally and return each row's source lineage. Resent rows are not appended again."""
    mart = build_mart(spark, source_dir, facts=FACTS, by_extract=True)
    return union_all(
        mart.read(fact.table).selectExpr(
            f"'{fact.table}' AS fact_table",
            f"{fact.id_column} AS source_id",
            EXTRACT_DATE,
            ROW_ID,
        )
        for fact in FACTS
    )


def incremental_sales_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load sales incrementally and return each sale with the store, product and customer versions it references."""
    attribute_by_dimension = {
        STORE: "region",
        PRODUCT: "category",
        CUSTOMER: "membership_type",
    }
    mart = build_mart(
        spark, source_dir, list(attribute_by_dimension), [SALES], by_extract=True
    )
    sales_df = stored_sales_df = mart.read(SALES.table)
    columns = []
    for dimension, attribute in attribute_by_dimension.items():
        version_column = f"{dimension.name}_version"
        versions_df = mart.read(dimension.table).selectExpr(
            dimension.key, f"{START} AS {version_column}", attribute
        )
        sales_df = lookup(
            sales_df,
            versions_df,
            dimension.key,
            ROW_ID,
            key_scan=lambda _: stored_sales_df,
        )
        columns += [dimension.id_column, version_column, attribute]
    return cast_decimals_to_double(
        sales_df.selectExpr(SALES.id_column, EXTRACT_DATE, *columns, "net_sales")
    )
