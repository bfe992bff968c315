"""Jobs that build individual dimensions from the raw tables in a scratch mart and return the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.calendar import CALENDAR_ATTRIBUTES
from tillhouse.functions.exact import cast_decimals_to_double
from tillhouse.model.schema import (
    CALENDAR_TABLE,
    CHANNEL,
    CUSTOMER,
    FULFILMENT_CENTER,
    PRODUCT,
    PROMOTION,
    STORE,
    SUPPLIER,
    Dimension,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.versions import VERSION_COLUMNS
from tillhouse.plans.partial import build_mart
from tillhouse.sources.tables import EXTRACT_DATE, ROW_ID


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the date dimension, with fiscal periods, for every date that appears in a valid row."""
    return (
        build_mart(spark, source_dir, calendar=True)
        .read(CALENDAR_TABLE)
        .selectExpr(*CALENDAR_ATTRIBUTES)
    )


def load_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the store dimension with standardised types and defaults for missing values."""
    return rebuild_dimension(spark, source_dir, STORE)


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product dimension with standardised categories and margin at list price."""
    return rebuild_dimension(spark, source_dir, PRODUCT)


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer dimension with gender, age band, membership tier and a validated email address."""
    return rebuild_dimension(spark, source_dir, CUSTOMER)


def load_dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the supplier dimension, excluding suppliers without a lead time."""
    return rebuild_dimension(spark, source_dir, SUPPLIER)


def load_dim_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the promotion dimension with standardised types and valid date ranges. Key 0 means no promotion."""
    return rebuild_dimension(spark, source_dir, PROMOTION)


def load_dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales channel dimension with standardised names."""
    return rebuild_dimension(spark, source_dir, CHANNEL).drop("channel_type")


def load_dim_fulfilment_center(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fulfilment center dimension used by online orders."""
    return rebuild_dimension(spark, source_dir, FULFILMENT_CENTER)


def rebuild_dimension(
    spark: SparkSession, source_dir: str, dimension: Dimension
) -> DataFrame:
    """Rebuild a dimension and return its rows: the Unknown member plus each id whose first row is valid."""
    dimension_df = build_mart(spark, source_dir, [dimension]).read(dimension.table)
    return cast_decimals_to_double(
        dimension_df.selectExpr(dimension.key, *dimension.columns)
    )


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer. Changing only the join date does not create a version."""
    return _load_dimension_versions(spark, source_dir, CUSTOMER)


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's price, cost and classification."""
    return _load_dimension_versions(spark, source_dir, PRODUCT).drop(
        "standard_margin_pct"
    )


def store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each store. Changing only the opening date does not create a version."""
    return _load_dimension_versions(spark, source_dir, STORE)


def supplier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each supplier and its lead time."""
    return _load_dimension_versions(spark, source_dir, SUPPLIER)


def _load_dimension_versions(
    spark: SparkSession, source_dir: str, dimension: Dimension
) -> DataFrame:
    versions_df = build_mart(spark, source_dir, [dimension], by_extract=True).read(
        dimension.table
    )
    return cast_decimals_to_double(
        versions_df.selectExpr(dimension.key, *dimension.columns, *VERSION_COLUMNS)
    )


def load_insert_only_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load promotions, channels and fulfilment centers incrementally and return each member with its lineage."""
    dimensions = (PROMOTION, CHANNEL, FULFILMENT_CENTER)
    mart = build_mart(spark, source_dir, dimensions, by_extract=True)
    return union_all(
        mart.read(dimension.table).selectExpr(
            f"'{dimension.table}' AS dimension_name",
            f"{dimension.key} AS member_key",
            f"{dimension.id_column} AS member_id",
            f"{dimension.name}_name AS member_name",
            EXTRACT_DATE,
            ROW_ID,
        )
        for dimension in dimensions
    )
