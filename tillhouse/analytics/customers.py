"""Customer segmentation and sales channel reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.exact import (
    cast_decimals_to_double,
    rounded_ratio,
    rounded_sum,
)
from tillhouse.model.schema import CUSTOMER, DELIVERIES, ORDERS, SALES
from tillhouse.model.transform import DIGITAL, MEMBERSHIP_TIERS, NO_MEMBERSHIP, UNKNOWN
from tillhouse.warehouse.star import open_star_schema

MEMBERSHIP_COLUMNS = {tier: tier.lower() for tier in MEMBERSHIP_TIERS} | {
    NO_MEMBERSHIP: "no_membership",
    UNKNOWN: "unknown_customer",
}


def customer_segments_by_channel(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate customer counts, transactions and net sales by channel, membership type and age group.

    All sales without a known customer are attributed to a single customer.
    """
    group_columns = ("channel_name", "membership_type", "age_group")
    sales_df = open_star_schema(spark, location).select(
        SALES, *group_columns, "customer_id", "net_sales"
    )
    segments_df = sales_df.groupBy(*group_columns).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count("*").alias("transactions"),
        rounded_sum("net_sales").alias("net_sales"),
        rounded_ratio(F.sum("net_sales"), F.count("*"), 2).alias(
            "avg_transaction_value"
        ),
    )
    return cast_decimals_to_double(
        segments_df.orderBy(
            "channel_name", F.desc("net_sales"), "membership_type", "age_group"
        )
    )


def channel_membership_pivot(spark: SparkSession, location: str) -> DataFrame:
    """Pivot net sales to one row per channel and one column per membership tier, filling nulls with 0."""
    sales_df = open_star_schema(spark, location).select(
        SALES, "channel_name", "membership_type", "net_sales"
    )
    pivot_df = (
        sales_df.groupBy("channel_name")
        .pivot("membership_type", list(MEMBERSHIP_COLUMNS))
        .sum("net_sales")
    )
    return cast_decimals_to_double(
        pivot_df.toDF("channel_name", *MEMBERSHIP_COLUMNS.values())
    ).fillna(0.0)


def customer_omnichannel_profile(spark: SparkSession, location: str) -> DataFrame:
    """Summarise store sales, digital sales, orders and late deliveries per known customer, including inactive ones.

    Each fact is pre-aggregated to one row per customer, so hot keys such as shared cards do not skew the joins.
    """
    star = open_star_schema(spark, location)
    is_digital = F.col("channel_type") == DIGITAL
    sales_df = star.select(
        SALES, "full_date", "channel_type", "net_sales", unchecked=["customer_id"]
    )
    sales_totals_df = sales_df.groupBy("customer_id").agg(
        F.count("*").alias("transactions"),
        F.sum(F.when(~is_digital, F.col("net_sales"))).alias("store_net_sales"),
        F.sum(F.when(is_digital, F.col("net_sales"))).alias("digital_net_sales"),
        F.min("full_date").alias("first_sale"),
        F.max("full_date").alias("last_sale"),
    )
    order_totals_df = (
        star.facts(ORDERS)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("online_orders"),
            F.sum("total_order_value").alias("online_order_value"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    late_deliveries_df = (
        star.facts(DELIVERIES)
        .filter("on_time_flag = 0")
        .groupBy("customer_id")
        .agg(F.count("*").alias("late_deliveries"))
    )

    profiles_df = star.members(CUSTOMER).select("customer_id", "membership_type")
    for activity_df in (sales_totals_df, order_totals_df, late_deliveries_df):
        profiles_df = profiles_df.join(activity_df, "customer_id", "left")
    shops_in_store = F.isnotnull("store_net_sales")
    shops_online = F.isnotnull("digital_net_sales") | F.isnotnull("online_orders")
    shopper_type = (
        F.when(shops_in_store & shops_online, "omnichannel")
        .when(shops_in_store, "store")
        .when(shops_online, "digital")
    )
    measure_columns = (
        "transactions",
        "store_net_sales",
        "digital_net_sales",
        "online_orders",
        "online_order_value",
        "late_deliveries",
    )
    return cast_decimals_to_double(
        profiles_df.select(
            "customer_id",
            "membership_type",
            *(F.zeroifnull(name).alias(name) for name in measure_columns),
            F.least("first_sale", "first_order").alias("first_activity_date"),
            F.greatest("last_sale", "last_order").alias("last_activity_date"),
            shopper_type.otherwise("inactive").alias("shopper_type"),
        )
    )
