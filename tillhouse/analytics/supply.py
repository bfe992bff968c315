"""Inventory and procurement reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.exact import cast_decimals_to_double, mean_percent, rounded_sum
from tillhouse.model.schema import INVENTORY, PROCUREMENT, SALES, UNKNOWN_ID
from tillhouse.operators.frames import top_rows, union_all
from tillhouse.operators.sequences import with_floored_balance, with_previous_row
from tillhouse.warehouse.star import StarSchema, open_star_schema

TOP_INVENTORY_VARIANCES = 20
STOCK_GROUP_COLUMNS = ("region", "store_name", "category")
STOCK_MEASURES = ("closing_stock", "stock_variance_abs", "shrinkage_rate")

# Partition keys and sort order for the inventory snapshots of each store and product.
STORE_PRODUCT_KEYS = ("store_id", "product_id")
SNAPSHOT_ORDER_COLUMNS = ("snapshot_date", "inventory_record_id")


def aggregate_stock(inventory_df: DataFrame) -> DataFrame:
    """Compute exact stock totals by region, store and category, using absolute rather than net variance."""
    return inventory_df.groupBy(*STOCK_GROUP_COLUMNS).agg(
        F.count("*").alias("inventory_records"),
        F.sum("closing_stock").alias("total_closing_stock"),
        F.sum("stock_variance_abs").alias("total_abs_stock_variance"),
        mean_percent("shrinkage_rate").alias("avg_shrinkage_pct"),
    )


def rank_stock_variances(
    inventory_df: DataFrame, count: int = TOP_INVENTORY_VARIANCES
) -> DataFrame:
    """Return the top ``count`` groups from ``aggregate_stock`` by exact absolute variance, breaking ties by name."""
    totals_df = aggregate_stock(inventory_df).drop("inventory_records")
    return top_rows(
        totals_df, count, F.desc("total_abs_stock_variance"), *STOCK_GROUP_COLUMNS
    )


def inventory_support(spark: SparkSession, location: str) -> DataFrame:
    """Return stock totals for every region, store and category, sorted by absolute variance descending."""
    totals_df = aggregate_stock(
        open_star_schema(spark, location).select(
            INVENTORY, *STOCK_GROUP_COLUMNS, *STOCK_MEASURES
        )
    )
    total_cols = ("total_closing_stock", "total_abs_stock_variance")
    rounded_df = totals_df.withColumns({name: F.round(name, 2) for name in total_cols})
    return cast_decimals_to_double(
        rounded_df.orderBy(F.desc("total_abs_stock_variance"), *STOCK_GROUP_COLUMNS)
    )


def top_inventory_variances(
    spark: SparkSession, location: str, count: int = TOP_INVENTORY_VARIANCES
) -> DataFrame:
    """Return the store and category groups with the largest absolute stock variance."""
    inventory_df = open_star_schema(spark, location).select(
        INVENTORY, *STOCK_GROUP_COLUMNS, *STOCK_MEASURES
    )
    return cast_decimals_to_double(rank_stock_variances(inventory_df, count))


def inventory_variance_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Return net stock variance (surpluses offset shortfalls) and mean shrinkage by product category."""
    inventory_df = open_star_schema(spark, location).select(
        INVENTORY, "category", "stock_variance", "shrinkage_rate"
    )
    categories_df = inventory_df.groupBy("category").agg(
        rounded_sum("stock_variance").alias("total_stock_variance"),
        mean_percent("shrinkage_rate").alias("avg_shrinkage_pct"),
    )
    return cast_decimals_to_double(
        categories_df.orderBy(F.abs("total_stock_variance").desc(), "category")
    )


def supplier_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return spend, fill rate and late delivery rate by supplier name. Unreceived orders do not count as late."""
    orders_df = open_star_schema(spark, location).select(
        PROCUREMENT,
        "supplier_name",
        "purchase_amount",
        "fill_rate",
        "late_delivery_flag",
    )
    suppliers_df = orders_df.groupBy("supplier_name").agg(
        F.count("*").alias("purchase_orders"),
        rounded_sum("purchase_amount").alias("total_purchase_amount"),
        mean_percent("fill_rate").alias("avg_fill_rate_pct"),
        mean_percent("late_delivery_flag").alias("late_delivery_percentage"),
    )
    return cast_decimals_to_double(
        suppliers_df.orderBy(F.desc("total_purchase_amount"), "supplier_name")
    )


def product_month_drill_across(spark: SparkSession, location: str) -> DataFrame:
    """Return sales, purchases, stock loss and closing stock by product and month.

    ``last_closing_stock`` sums each store's latest snapshot in the month, and is null if there is no snapshot.
    """
    star = open_star_schema(spark, location)
    group_cols = ("product_id", "year_month")
    sales_cols = ("quantity_sold", "net_sales")
    purchase_cols = ("ordered_qty", "received_qty", "purchase_amount")
    inventory_df = star.select(
        INVENTORY,
        *group_cols,
        "store_id",
        *SNAPSHOT_ORDER_COLUMNS,
        "stock_loss",
        "closing_stock",
    )
    store_stock_df = inventory_df.groupBy(*group_cols, "store_id").agg(
        F.sum("stock_loss").alias("stock_loss"),
        F.max_by("closing_stock", F.struct(*SNAPSHOT_ORDER_COLUMNS)).alias(
            "closing_stock"
        ),
    )
    movements_df = union_all(
        [
            star.select(SALES, *group_cols, *sales_cols),
            star.select(PROCUREMENT, *group_cols, *purchase_cols),
            store_stock_df,
        ]
    )
    return cast_decimals_to_double(
        movements_df.groupBy(*group_cols).agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in (*sales_cols, *purchase_cols, "stock_loss")
            ),
            F.sum("closing_stock").alias("last_closing_stock"),
        )
    )


def shelf_counts(star: StarSchema, *measure_cols: str) -> DataFrame:
    """Return inventory snapshots with the given measures, excluding unknown stores and products."""
    inventory_df = star.select(
        INVENTORY,
        "inventory_record_id",
        *STORE_PRODUCT_KEYS,
        "snapshot_date",
        *measure_cols,
    )
    return inventory_df.filter(
        f"store_id != '{UNKNOWN_ID}' AND product_id != '{UNKNOWN_ID}'"
    )


def inventory_continuity_breaks(spark: SparkSession, location: str) -> DataFrame:
    """Return snapshots whose opening stock differs from the previous closing stock for that store and product."""
    snapshots_df = shelf_counts(
        open_star_schema(spark, location), "opening_stock", "closing_stock"
    )
    lagged_df = with_previous_row(
        snapshots_df,
        STORE_PRODUCT_KEYS,
        SNAPSHOT_ORDER_COLUMNS,
        ["closing_stock"],
        "previous",
    )
    return cast_decimals_to_double(
        lagged_df.filter("opening_stock != previous.closing_stock").selectExpr(
            "inventory_record_id",
            *STORE_PRODUCT_KEYS,
            "snapshot_date",
            "opening_stock",
            "previous.inventory_record_id AS previous_record_id",
            "previous.closing_stock AS previous_closing_stock",
            "datediff(snapshot_date, previous.snapshot_date) AS gap_days",
            "opening_stock - previous.closing_stock AS unexplained_change",
        )
    )


def stock_roll_forward(spark: SparkSession, location: str) -> DataFrame:
    """Compute book stock from the first opening stock plus cumulative movements, and each snapshot's drift from it.

    The running balance is floored at 0.
    """
    snapshots_df = (
        shelf_counts(
            open_star_schema(spark, location),
            "opening_stock",
            "calculated_closing_stock",
            "closing_stock",
        )
        .withColumn("movement", F.expr("calculated_closing_stock - opening_stock"))
        .drop("calculated_closing_stock")
    )
    balances_df = with_floored_balance(
        snapshots_df,
        STORE_PRODUCT_KEYS,
        SNAPSHOT_ORDER_COLUMNS,
        "opening_stock",
        "movement",
        "book_stock",
    )
    return cast_decimals_to_double(
        balances_df.selectExpr(
            "inventory_record_id",
            *STORE_PRODUCT_KEYS,
            "snapshot_date",
            "closing_stock",
            "book_stock",
            "closing_stock - book_stock AS drift",
        )
    )
