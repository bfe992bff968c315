"""Datasets for a three-page dashboard with a shared filter selection.

Each page is a long-format table of ``panel``, ``label``, ``measure`` and ``value``, suitable for any charting tool.
A page scans each fact once, pre-aggregating the filtered rows to the finest grain that its panels need.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.sales import best_channel_categories
from tillhouse.analytics.supply import (
    STOCK_GROUP_COLUMNS,
    STOCK_MEASURES,
    rank_stock_variances,
)
from tillhouse.functions.exact import percent, ratio
from tillhouse.model.schema import DELIVERIES, INVENTORY, ORDERS, SALES, Fact
from tillhouse.operators.frames import union_all
from tillhouse.operators.sequences import with_row_number
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import materialise
from tillhouse.warehouse.star import StarSchema, open_star_schema

# Filters that apply to each fact. The date range applies to all four; deliveries use the actual delivery date.
FILTER_COLUMNS_BY_FACT = {
    SALES: ("channel_name", "region", "category", "membership_type"),
    ORDERS: ("channel_name", "membership_type"),
    DELIVERIES: ("channel_name",),
    INVENTORY: ("region", "category"),
}


@dataclass(frozen=True)
class Selection:
    """User-selected filters. ``period`` bounds are inclusive, in either order; an empty list disables that filter."""

    period: tuple[datetime.date, datetime.date] | None = None
    channel_name: Sequence[str] = ()
    region: Sequence[str] = ()
    category: Sequence[str] = ()
    membership_type: Sequence[str] = ()

    def rows(self, star: StarSchema, fact: Fact, *columns: str) -> DataFrame:
        """Return the fact rows that match all applicable filters."""
        filters = {name: getattr(self, name) for name in FILTER_COLUMNS_BY_FACT[fact]}
        return star.select(fact, *columns, only=filters, period=self.period)

    def totals(
        self,
        star: StarSchema,
        fact: Fact,
        grain: Sequence[str],
        sum_columns: Sequence[str],
        count_alias: str,
    ) -> DataFrame:
        """Count and sum the filtered fact rows at ``grain``, materialising the result for reuse across panels."""
        grouped = self.rows(star, fact, *grain, *sum_columns).groupBy(*grain)
        return materialise(
            grouped.agg(
                F.count("*").alias(count_alias),
                *_alias_measures(_sum_columns(*sum_columns)),
            )
        )


# Initial dashboard filters: staple food categories, upper membership tiers and the main channels in 2025.
DEFAULT_SELECTION = Selection(
    period=(datetime.date(2025, 1, 1), datetime.date(2025, 12, 31)),
    channel_name=("Store", "eCommerce", "Mobile App"),
    category=("Dairy", "Bakery", "Fresh Produce", "Pantry"),
    membership_type=("Silver", "Gold", "Platinum"),
)


def dashboard_filters(
    spark: SparkSession, location: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the rows of all four datasets that match the selection, each with its date and primary measure."""
    star = open_star_schema(spark, location)
    datasets = (
        ("sales", SALES, "net_sales"),
        ("online_orders", ORDERS, "total_order_value"),
        ("delivery", DELIVERIES, "delay_hours"),
        ("inventory", INVENTORY, "closing_stock"),
    )
    return union_all(
        selection.rows(
            star, fact, fact.id_column, "full_date", amount_column
        ).selectExpr(
            f"'{name}' AS dataset",
            f"{fact.id_column} AS source_id",
            "full_date",
            f"double({amount_column}) AS amount",
        )
        for name, fact, amount_column in datasets
    )


def dashboard_filter_options(spark: SparkSession, location: str) -> DataFrame:
    """Return the filter options: distinct values in sales with their sort positions, and the overall date range."""
    star = open_star_schema(spark, location)
    filter_columns = FILTER_COLUMNS_BY_FACT[SALES]
    date_bounds = F.min("full_date").alias("first_date"), F.max("full_date").alias(
        "last_date"
    )
    options_df = materialise(
        star.select(SALES, "full_date", *filter_columns)
        .unpivot("full_date", list(filter_columns), "filter_name", "option_value")
        .groupBy("filter_name", "option_value")
        .agg(*date_bounds)
    )
    periods_df = union_all(
        [
            options_df,
            *(
                star.select(fact, "full_date").agg(*date_bounds)
                for fact in (ORDERS, INVENTORY)
            ),
        ]
    )
    bounds_df = periods_df.selectExpr(
        "string(min(first_date)) AS first_date", "string(max(last_date)) AS last_date"
    )
    dates_df = (
        bounds_df.unpivot([], bounds_df.columns, "filter_name", "option_value")
        .dropna()
        .withColumn("position", F.lit(1))
    )
    values_df = with_row_number(
        options_df.select("filter_name", "option_value"),
        ["filter_name"],
        ["option_value"],
        "position",
    )
    return values_df.withColumn("position", F.col("position").cast("int")).unionByName(
        dates_df
    )


def dashboard_overview_page(
    spark: SparkSession, location: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Build the executive overview page: KPIs and sales by month, channel type, channel and top categories."""
    star = open_star_schema(spark, location)
    grain = ("year_month", "channel_type", "channel_name", "category")
    sales_df, orders_df, deliveries_df, inventory_df = run_concurrently(
        spark,
        [
            lambda: selection.totals(
                star, SALES, grain, ["net_sales", "gross_profit"], "transactions"
            ),
            lambda: selection.totals(
                star, ORDERS, [], ["total_order_value", "fulfilled_flag"], "orders"
            ),
            lambda: selection.totals(
                star, DELIVERIES, [], ["on_time_flag"], "deliveries"
            ),
            lambda: selection.totals(
                star, INVENTORY, [], ["shrinkage_rate"], "records"
            ),
        ],
    )
    return union_all(
        [
            _build_kpis(
                sales_df,
                _sum_columns("net_sales", "transactions")
                | {"gross_margin_pct": _pct("gross_profit", "net_sales")},
            ),
            _build_kpis(
                orders_df,
                {
                    "online_order_value": F.sum("total_order_value"),
                    "fulfilment_rate_pct": _pct("fulfilled_flag", "orders"),
                },
            ),
            _build_kpis(
                deliveries_df,
                {"on_time_delivery_pct": _pct("on_time_flag", "deliveries")},
            ),
            _build_kpis(
                inventory_df, {"shrinkage_pct": _pct("shrinkage_rate", "records")}
            ),
            _build_panel(
                "month",
                sales_df,
                ["year_month"],
                _sum_columns("net_sales", "gross_profit"),
            ),
            _build_panel(
                "channel_type",
                sales_df,
                ["channel_type"],
                _sum_columns("net_sales", "transactions"),
            ),
            _build_panel(
                "channel",
                sales_df,
                ["channel_name"],
                _sum_columns("net_sales", "gross_profit"),
            ),
            _unpivot_metrics(
                "channel_category",
                best_channel_categories(sales_df).drop("position"),
                ["channel_name", "category"],
            ),
        ]
    )


def dashboard_customer_page(
    spark: SparkSession, location: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Build the customer page: KPIs, top channel and tier, and sales by segment, tier, age group and channel."""
    segment_columns = ["channel_name", "membership_type", "age_group"]
    sales_df = selection.rows(
        open_star_schema(spark, location),
        SALES,
        *segment_columns,
        "customer_id",
        "net_sales",
    )
    # Distinct customer counts are not additive across segments, so the grand total needs its own grouping set.
    aggregated_df = materialise(
        sales_df.groupingSets([segment_columns, []], *segment_columns).agg(
            (F.grouping_id() > 0).alias("is_total"),
            F.count_distinct("customer_id").alias("customers"),
            F.count("*").alias("transactions"),
            F.sum("net_sales").alias("net_sales"),
        )
    )
    segments_df = aggregated_df.filter("NOT is_total")

    # There are at most six membership tiers, so the collected set stays small.
    tiers = segments_df.select(F.collect_set("membership_type")).scalar()
    zero_fill_df = segments_df.select(
        "channel_name",
        F.explode(tiers).alias("membership_type"),
        F.lit(0).alias("net_sales"),
    )
    return union_all(
        [
            _build_kpis(
                aggregated_df.filter("is_total"),
                {
                    **_sum_columns("customers"),
                    "avg_transaction_value": ratio(
                        F.sum("net_sales"), F.sum("transactions")
                    ),
                },
            ),
            _get_top_by_net_sales("top_channel", segments_df, "channel_name"),
            _get_top_by_net_sales("top_membership", segments_df, "membership_type"),
            _unpivot_metrics(
                "segment",
                segments_df.select(*segment_columns, "customers", "net_sales"),
                segment_columns,
            ),
            _build_panel(
                "membership",
                segments_df,
                ["membership_type"],
                _sum_columns("net_sales"),
            ),
            _build_panel(
                "age", segments_df, ["age_group"], _sum_columns("transactions")
            ),
            _build_panel(
                "channel_membership",
                union_all([segments_df, zero_fill_df]),
                segment_columns[:2],
                _sum_columns("net_sales"),
            ),
        ]
    )


def dashboard_fulfilment_page(
    spark: SparkSession, location: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Build the fulfilment page: orders by status, deliveries by partner and center, and the largest stock variances."""
    star = open_star_schema(spark, location)
    grain = ("delivery_partner", "fulfilment_center_name")
    orders_df, deliveries_df, variances_df = run_concurrently(
        spark,
        [
            lambda: selection.totals(
                star,
                ORDERS,
                ["order_status"],
                ["total_order_value", "fulfilled_flag"],
                "orders",
            ),
            lambda: selection.totals(
                star, DELIVERIES, grain, ["on_time_flag", "delay_hours"], "deliveries"
            ),
            lambda: materialise(
                rank_stock_variances(
                    selection.rows(
                        star, INVENTORY, *STOCK_GROUP_COLUMNS, *STOCK_MEASURES
                    )
                )
            ),
        ],
    )

    delivery_count = F.sum("deliveries")
    delay_measure = {"avg_delay_hours": ratio(F.sum("delay_hours"), delivery_count)}
    delivery_measures = {
        "deliveries": delivery_count,
        "on_time_delivery_pct": percent(F.sum("on_time_flag"), delivery_count),
    } | delay_measure
    return union_all(
        [
            _build_kpis(
                orders_df,
                _sum_columns("orders", "total_order_value")
                | {"fulfilment_rate_pct": _pct("fulfilled_flag", "orders")},
            ),
            _build_kpis(
                deliveries_df,
                {"on_time_delivery_pct": _pct("on_time_flag", "deliveries")}
                | delay_measure,
            ),
            _unpivot_metrics(
                "order_status", orders_df.drop("fulfilled_flag"), ["order_status"]
            ),
            _build_panel(
                "partner", deliveries_df, ["delivery_partner"], delivery_measures
            ),
            _build_panel(
                "center", deliveries_df, ["fulfilment_center_name"], delivery_measures
            ),
            _unpivot_metrics(
                "inventory", variances_df.drop("position"), STOCK_GROUP_COLUMNS
            ),
        ]
    )


def _sum_columns(*columns: str) -> dict[str, Column]:
    return {column: F.sum(column) for column in columns}


def _pct(numerator: str, denominator: str) -> Column:
    return 100 * ratio(F.sum(numerator), F.sum(denominator))


def _alias_measures(measures: Mapping[str, Column]) -> list[Column]:
    return [measure.alias(name) for name, measure in measures.items()]


def _unpivot_metrics(
    panel: str, df: DataFrame, label_columns: Sequence[str]
) -> DataFrame:
    """Unpivot all columns except ``label_columns`` into one row per label and measure."""
    label_expr = (
        f"concat_ws('|', {', '.join(label_columns)})" if label_columns else "'all'"
    )
    map_entries = ", ".join(
        f"'{name}', double({name})" for name in df.columns if name not in label_columns
    )
    return df.selectExpr(
        f"'{panel}' AS panel",
        f"{label_expr} AS label",
        f"explode(map({map_entries})) AS (measure, value)",
    )


def _build_panel(
    panel: str,
    df: DataFrame,
    group_columns: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    return _unpivot_metrics(
        panel, df.groupBy(*group_columns).agg(*_alias_measures(measures)), group_columns
    )


def _build_kpis(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Build the KPI panel, replacing null measures with 0."""
    return _build_panel(
        "kpi",
        df,
        [],
        {name: F.zeroifnull(measure) for name, measure in measures.items()},
    )


def _get_top_by_net_sales(panel: str, sales_df: DataFrame, column: str) -> DataFrame:
    """Return the ``column`` value with the highest net sales, breaking ties by name, or '-' if there are no sales."""
    totals_df = sales_df.groupBy(column).agg(F.sum("net_sales").alias("net_sales"))
    top_df = totals_df.selectExpr(
        f"coalesce(min_by({column}, struct(-net_sales, {column})), '-') AS {column}",
        "zeroifnull(max(net_sales)) AS net_sales",
    )
    return _unpivot_metrics(panel, top_df, [column])
