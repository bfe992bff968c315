"""Approximate aggregations using fixed-size sketches. Tasks aggregate locally, so only the sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.schema import DELIVERIES, SALES, UNKNOWN_ID
from tillhouse.warehouse.star import open_star_schema

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
REACH_SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
DELIVERY_PERCENTILES = (50, 90, 99)


def approx_customer_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct known customers by channel and month. Totals merge HLL sketches to avoid double counting."""
    group_columns = ("channel_name", "year_month")
    sales_df = (
        open_star_schema(spark, location)
        .select(SALES, *group_columns, "customer_id")
        .filter(F.col("customer_id") != UNKNOWN_ID)
    )
    sketches_df = sales_df.groupBy(*group_columns).agg(
        F.count("*").alias("transactions"),
        F.hll_sketch_agg("customer_id", REACH_SKETCH_LG_K).alias("buyers"),
    )
    return (
        sketches_df.cube(*group_columns)
        .agg(
            F.expr(
                "array('cell', 'channel', 'month', 'total')[int(grouping_id())]"
            ).alias("level"),
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
        .select("level", *group_columns, "transactions", "approx_customers")
    )


def approx_delivery_time_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate median and tail percentiles of delivery time per partner, exposing slow deliveries that a mean hides."""
    probabilities = [percentile / 100 for percentile in DELIVERY_PERCENTILES]
    summary_df = (
        open_star_schema(spark, location)
        .facts(DELIVERIES)
        .groupBy("delivery_partner")
        .agg(
            F.count("*").alias("deliveries"),
            F.percentile_approx(
                "delivery_time_minutes", probabilities, QUANTILE_ACCURACY
            ).alias("minutes"),
        )
    )
    quantile_exprs = (
        f"minutes[{index}] AS p{percentile}_minutes"
        for index, percentile in enumerate(DELIVERY_PERCENTILES)
    )
    return summary_df.selectExpr("delivery_partner", "deliveries", *quantile_exprs)
