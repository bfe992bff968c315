"""Reports on online orders and their deliveries. On-time deliveries count as a delay of 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.exact import (
    cast_decimals_to_double,
    mean_percent,
    rounded_mean,
    rounded_sum,
)
from tillhouse.model.schema import DELIVERIES, ORDERS
from tillhouse.warehouse.star import open_star_schema


def order_status_summary(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate online order count, order value (including delivery fees) and fulfilment rate by status."""
    summary_df = (
        open_star_schema(spark, location)
        .facts(ORDERS)
        .groupBy("order_status")
        .agg(
            F.count("*").alias("orders"),
            rounded_sum("total_order_value").alias("total_order_value"),
            rounded_mean("total_order_value").alias("avg_order_value"),
            mean_percent("fulfilled_flag").alias("fulfilment_rate_pct"),
        )
    )
    return cast_decimals_to_double(
        summary_df.orderBy(F.desc("total_order_value"), "order_status")
    )


def delivery_by_partner(spark: SparkSession, location: str) -> DataFrame:
    """Return on-time rate, average delay and order accuracy per delivery partner, highest on-time rate first."""
    summary_df = (
        open_star_schema(spark, location)
        .facts(DELIVERIES)
        .groupBy("delivery_partner")
        .agg(
            F.count("*").alias("deliveries"),
            mean_percent("on_time_flag").alias("on_time_delivery_pct"),
            rounded_mean("delay_minutes").alias("avg_delay_minutes"),
            rounded_mean("delay_hours").alias("avg_delay_hours"),
            mean_percent("order_accuracy_flag").alias("order_accuracy_pct"),
        )
    )
    return cast_decimals_to_double(
        summary_df.orderBy(
            F.desc("on_time_delivery_pct"), "avg_delay_minutes", "delivery_partner"
        )
    )


def delivery_by_center(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate delivery performance by the order's fulfilment center, highest on-time rate first."""
    center_columns = ("fulfilment_center_name", "fulfilment_city", "fulfilment_state")
    deliveries_df = open_star_schema(spark, location).select(
        DELIVERIES,
        *center_columns,
        "on_time_flag",
        "delay_hours",
        "order_accuracy_flag",
    )
    summary_df = deliveries_df.groupBy(*center_columns).agg(
        F.count("*").alias("deliveries"),
        mean_percent("on_time_flag").alias("on_time_delivery_pct"),
        rounded_mean("delay_hours").alias("avg_delay_hours"),
        mean_percent("order_accuracy_flag").alias("order_accuracy_pct"),
    )
    sorted_df = summary_df.orderBy(
        F.desc("on_time_delivery_pct"), "avg_delay_hours", *center_columns
    )
    return cast_decimals_to_double(
        sorted_df.withColumnsRenamed(
            {"fulfilment_city": "city", "fulfilment_state": "state"}
        )
    )


def delivery_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate delivery count, average delay and on-time rate by the status the delivery partner reported."""
    return cast_decimals_to_double(
        open_star_schema(spark, location)
        .facts(DELIVERIES)
        .groupBy("delivery_status")
        .agg(
            F.count("*").alias("deliveries"),
            rounded_mean("delay_hours").alias("avg_delay_hours"),
            mean_percent("on_time_flag").alias("on_time_percentage"),
        )
    )
