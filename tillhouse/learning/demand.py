"""Forecast daily demand per product category.

Daily sales of a single category are too noisy to model, so the total sales count across all categories is
forecast as recent level * weekday factor * seasonal factor. Each category's forecast is that total multiplied by
the ratio of its quantity sold to the total sales count over the past year.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.exact import ratio
from tillhouse.model.schema import SALES
from tillhouse.sources.folders import materialise
from tillhouse.warehouse.star import open_star_schema

FIRST_FORECAST_DAY = datetime.date(2025, 12, 4)
HORIZON_DAYS = 28
LEVEL_WINDOW_DAYS = 28
MIX_WINDOW_DAYS = 364
# Prior-year daily sales volume at which a date's own average and its 7-day moving average get equal weight.
SMOOTHING_PRIOR_SALES = 100


def category_demand_forecast(
    spark: SparkSession,
    location: str,
    first_day: datetime.date = FIRST_FORECAST_DAY,
    mix_days: int = MIX_WINDOW_DAYS,
) -> DataFrame:
    """Forecast four weeks from ``first_day`` for each previously sold category, using only earlier sales.

    Weekday and seasonal factors are estimated from the full history, and the category mix from the last
    ``mix_days`` days.
    The output also includes the actual quantity sold and a baseline: the daily mean of the last four weeks.
    """
    sales_df = open_star_schema(spark, location).select(
        SALES, "category", "full_date", "quantity_sold"
    )
    day_offset = F.datediff("full_date", F.lit(first_day)).alias("ahead")
    daily_df = materialise(
        sales_df.groupBy("category", day_offset).agg(
            F.count("*").alias("sales"), F.sum("quantity_sold").alias("quantity")
        )
    )
    history_df = daily_df.filter("ahead < 0")

    def trailing_sum(column: str, days: int) -> Column:
        return F.expr(f"zeroifnull(sum({column}) FILTER (WHERE ahead >= -{days}))")

    categories_df = history_df.groupBy("category").agg(
        ratio(
            trailing_sum("quantity", LEVEL_WINDOW_DAYS), F.lit(LEVEL_WINDOW_DAYS)
        ).alias("baseline_quantity"),
        trailing_sum("quantity", mix_days).alias("yearly_quantity"),
    )
    quantity_per_sale = ratio(
        F.col("yearly_quantity"),
        history_df.select(trailing_sum("sales", mix_days)).scalar(),
    )
    horizon_df = categories_df.withColumn(
        "ahead", F.explode(F.expr(f"sequence(0, {HORIZON_DAYS - 1})"))
    )
    forecast_df = horizon_df.join(
        F.broadcast(_forecast_total_sales(history_df, first_day)), "ahead", "left"
    )
    return forecast_df.join(daily_df, ["category", "ahead"], "left").select(
        "category",
        F.date_add(F.lit(first_day), "ahead").alias("forecast_date"),
        F.zeroifnull("quantity").cast("double").alias("actual_quantity"),
        "baseline_quantity",
        F.coalesce(
            F.col("expected_sales") * quantity_per_sale, "baseline_quantity"
        ).alias("forecast_quantity"),
    )


def _forecast_total_sales(history_df: DataFrame, first_day: datetime.date) -> DataFrame:
    """Forecast daily ``expected_sales`` across all categories, after aggregating the history to one row per day."""
    history_days = max(
        -(history_df.agg(F.min("ahead")).first()[0] or 0), LEVEL_WINDOW_DAYS
    )
    date_spine_df = history_df.sparkSession.range(
        -history_days, HORIZON_DAYS
    ).selectExpr("int(id) AS ahead", "0 AS sales")
    totals_df = (
        history_df.select("ahead", "sales")
        .unionByName(date_spine_df)
        .groupBy("ahead")
        .agg(F.sum("sales").alias("sales"))
    )
    global_window = Window.partitionBy()
    daily_df = (
        totals_df.repartition(1)
        .withColumns(
            {
                "day": F.date_add(F.lit(first_day), "ahead"),
                "opened": F.min(F.expr("if(sales > 0, ahead, NULL)")).over(
                    global_window
                ),
            }
        )
        .withColumn("sales", F.expr("if(ahead BETWEEN opened AND -1, sales, NULL)"))
    )

    weekday_window = Window.partitionBy(F.weekday("day"))
    month_day_window = Window.partitionBy(F.month("day"), F.day("day"))
    centered_week_window = Window.orderBy("ahead").rowsBetween(-3, 3)
    weekday_factor = F.try_divide(
        F.avg("sales").over(weekday_window), F.avg("sales").over(global_window)
    )
    daily_df = daily_df.withColumn("weekday_factor", weekday_factor).withColumn(
        "even", F.try_divide("sales", "weekday_factor")
    )

    # Average each date's weekday-adjusted sales in prior years, shrinking toward the 7-day average at low volumes.
    is_prior_year = F.col("ahead") < -LEVEL_WINDOW_DAYS
    daily_df = daily_df.withColumn(
        "week", F.avg("even").over(centered_week_window)
    ).withColumns(
        {
            "date_then": F.avg(F.when(is_prior_year, F.col("even"))).over(
                month_day_window
            ),
            "week_then": F.avg(
                F.when(is_prior_year & F.isnotnull("even"), F.col("week"))
            ).over(month_day_window),
        }
    )
    date_weight = f"week_then / (week_then + {SMOOTHING_PRIOR_SALES})"
    daily_df = daily_df.withColumn(
        "then", F.expr(f"week_then + {date_weight} * (date_then - week_then)")
    )

    is_recent = F.col("ahead").between(-LEVEL_WINDOW_DAYS, -1)
    current_level, prior_level = (
        F.avg(F.when(is_recent, F.col(name))).over(global_window)
        for name in ("even", "then")
    )
    seasonal_factor = F.coalesce(F.try_divide("then", prior_level), F.lit(1.0))
    expected_sales = current_level * F.col("weekday_factor") * seasonal_factor
    return daily_df.select("ahead", expected_sales.alias("expected_sales")).filter(
        "ahead >= 0"
    )
