"""The reporting model: named measures that can be grouped and filtered by any dimension attribute.

Filters propagate in one direction: from dimensions to related facts, and from orders to their deliveries.
As a result, deliveries are reported by order date, and a product slicer has no effect on orders.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import CALENDAR_ATTRIBUTES, build_calendar_columns
from tillhouse.functions.exact import cast_decimals_to_double, ratio
from tillhouse.model.schema import (
    DELIVERIES,
    DIMENSIONS,
    INVENTORY,
    ORDERS,
    SALES,
    Fact,
)
from tillhouse.operators.frames import join_summaries, union_all
from tillhouse.sources.folders import materialise
from tillhouse.warehouse.star import StarSchema, open_star_schema

Slicers = Mapping[str, Sequence]

# Upper bound of the average shrinkage gauge.
SHRINKAGE_GAUGE_MAXIMUM = 0.05
# Maximum row count for the smaller side of a cross join.
MOST_REPEATS = 10_000


class Measure(NamedTuple):
    """A SQL aggregate over one fact's ``StarSchema.counted_rows``, or a constant if ``fact`` is None."""

    fact: Fact | None
    aggregate: str


def _count_measure(fact: Fact) -> Measure:
    return Measure(fact, f"sum({fact.table})")


def _mean_measure(fact: Fact, column: str, per: str | None = None) -> Measure:
    return Measure(
        fact, f"try_divide(double(sum({column})), double(sum({per or fact.table})))"
    )


MEASURES = {
    "net_sales": Measure(SALES, "sum(net_sales)"),
    "gross_profit": Measure(SALES, "sum(gross_profit)"),
    "gross_margin": _mean_measure(SALES, "gross_profit", per="net_sales"),
    "sales_transactions": _count_measure(SALES),
    "avg_transaction_value": _mean_measure(SALES, "net_sales"),
    "total_online_order_value": Measure(ORDERS, "sum(total_order_value)"),
    "online_orders": _count_measure(ORDERS),
    "fulfilled_orders": Measure(ORDERS, "sum(fulfilled_flag)"),
    "fulfilment_rate": _mean_measure(ORDERS, "fulfilled_flag"),
    "on_time_deliveries": Measure(DELIVERIES, "sum(on_time_flag)"),
    "on_time_rate": _mean_measure(DELIVERIES, "on_time_flag"),
    "avg_delay_hours": _mean_measure(DELIVERIES, "delay_hours"),
    "closing_stock": Measure(INVENTORY, "sum(closing_stock)"),
    "total_stock_loss": Measure(INVENTORY, "sum(stock_loss)"),
    "avg_shrinkage_rate": _mean_measure(INVENTORY, "shrinkage_rate"),
}
HEADLINE_MEASURES = tuple(MEASURES)
MEASURES |= {
    "deliveries": _count_measure(DELIVERIES),
    "shrinkage_gauge_maximum": Measure(None, f"double({SHRINKAGE_GAUGE_MAXIMUM})"),
}

# For each fact: the input columns for its measures, and the fact-level attributes it can be grouped by.
_AMOUNT_COLUMNS = {
    SALES: ("net_sales", "gross_profit"),
    ORDERS: ("total_order_value", "fulfilled_flag"),
    DELIVERIES: ("on_time_flag", "delay_hours"),
    INVENTORY: ("closing_stock", "stock_loss", "shrinkage_rate"),
}
_FACT_ATTRIBUTES = {
    SALES: ("currency",),
    ORDERS: ("order_status",),
    DELIVERIES: ("order_status", "delivery_partner", "delivery_status"),
    INVENTORY: (),
}

DIGITAL_LOYALTY_SLICERS: Slicers = {
    "year": (2025,),
    "channel_name": ("eCommerce", "Mobile App", "Home Delivery"),
    "membership_type": ("Silver", "Gold", "Platinum"),
    "category": ("Dairy",),
}


def attributes_of(fact: Fact) -> set[str]:
    """Return the attributes whose filters propagate to ``fact``."""
    dimension_attributes = {
        name
        for dimension in fact.reachable_dimensions
        for name in dimension.report_columns
    }
    return {*CALENDAR_ATTRIBUTES, *dimension_attributes, *_FACT_ATTRIBUTES[fact]}


def evaluate_measures(
    star: StarSchema,
    measures: Sequence[str],
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute the named ``MEASURES``, grouped by the ``by`` attributes and filtered by ``slicers``.

    Facts are aggregated before they are joined to avoid fan-out. If a grouping attribute is unrelated to a measure's
    fact, the measure repeats for every value of that attribute left in its source table after applying the slicers.
    The result has a row for each group present in any requested fact; a measure is null where its fact has no rows.
    Constant measures add no rows unless only constants are requested.

    Raises ``ValueError`` for an unknown name, or if both sides of a cross join exceed ``MOST_REPEATS`` rows.
    """
    by, slicers = list(dict.fromkeys(by)), {
        name: values for name, values in (slicers or {}).items() if values
    }
    _validate_request(star, measures, [*by, *slicers])
    summary_dfs = []
    for df in _aggregate_facts(star, measures, by, slicers) or [star.spark.range(1)]:
        for values_df in _get_attribute_values(
            star, [name for name in by if name not in df.columns], slicers
        ):
            df = _cross_join(df, values_df)
        summary_dfs.append(df)
    df = join_summaries(summary_dfs, by) if len(summary_dfs) > 1 else summary_dfs[0]
    constants = {
        name: F.expr(MEASURES[name].aggregate)
        for name in measures
        if not MEASURES[name].fact
    }
    return df.withColumns(constants).selectExpr(*by, *measures)


def _validate_request(
    star: StarSchema, measures: Sequence[str], attributes: Sequence[str]
) -> None:
    valid_attributes = set().union(*map(attributes_of, _AMOUNT_COLUMNS))
    for dimension in DIMENSIONS:
        non_key_attributes = dimension.report_columns.keys() - {dimension.id_column}
        if not non_key_attributes.isdisjoint(attributes) and not star.has(dimension):
            valid_attributes -= non_key_attributes
    unknown = [name for name in measures if name not in MEASURES] + [
        name for name in attributes if name not in valid_attributes
    ]
    if unknown:
        raise ValueError(
            f"the reporting model has no measure or attribute {', '.join(unknown)}"
        )


def _build_agg_exprs(names: Iterable[str]) -> list[Column]:
    return [
        F.expr(MEASURES[name].aggregate).alias(name) for name in dict.fromkeys(names)
    ]


def _aggregate_facts(
    star: StarSchema, measures: Sequence[str], by: Sequence[str], slicers: Slicers
) -> list[DataFrame]:
    """Aggregate each requested fact by its related attributes, combining orders and deliveries where possible."""
    fact_groups = [
        [fact]
        for fact in _AMOUNT_COLUMNS
        if any(MEASURES[name].fact is fact for name in measures)
    ]
    delivery_only_attributes = attributes_of(DELIVERIES) - attributes_of(ORDERS)
    if (
        [ORDERS] in fact_groups
        and [DELIVERIES] in fact_groups
        and delivery_only_attributes.isdisjoint([*by, *slicers])
    ):
        fact_groups = [
            facts for facts in fact_groups if facts not in ([ORDERS], [DELIVERIES])
        ] + [[DELIVERIES, ORDERS]]

    def aggregate_group(facts: list[Fact]) -> DataFrame:
        related_attributes = attributes_of(facts[0])
        group_columns = [name for name in by if name in related_attributes]
        filters = {
            name: slicers[name] for name in slicers if name in related_attributes
        }
        df = (star.family_rows if len(facts) > 1 else star.counted_rows)(
            facts[0], group_columns, _AMOUNT_COLUMNS, filters
        )
        return df.groupBy(*group_columns).agg(
            *_build_agg_exprs(name for name in measures if MEASURES[name].fact in facts)
        )

    return list(map(aggregate_group, fact_groups))


def _get_attribute_values(
    star: StarSchema, names: Sequence[str], slicers: Slicers
) -> Iterator[DataFrame]:
    """Yield the distinct combinations of the named attributes per source table, filtered by that table's slicers."""
    remaining = set(names)

    def select_distinct(df: DataFrame, table_attributes: Iterable[str]) -> DataFrame:
        for name in slicers.keys() & table_attributes:
            df = df.filter(F.col(name).isin(list(slicers[name])))
        return materialise(
            df.selectExpr(
                *(name for name in names if name in table_attributes)
            ).distinct()
        )

    for dimension in DIMENSIONS:
        if star.has(dimension) and remaining & dimension.report_columns.keys():
            remaining -= dimension.report_columns.keys()
            yield select_distinct(star.attributes(dimension), dimension.report_columns)
    if remaining.intersection(CALENDAR_ATTRIBUTES):
        remaining.difference_update(CALENDAR_ATTRIBUTES)
        dates_df = union_all(
            star.select(fact, "full_date").distinct() for fact in _AMOUNT_COLUMNS
        )
        yield select_distinct(
            dates_df.withColumns(build_calendar_columns("full_date")),
            CALENDAR_ATTRIBUTES,
        )
    for fact in _AMOUNT_COLUMNS:
        if fact_attributes := sorted(remaining & attributes_of(fact)):
            remaining.difference_update(fact_attributes)
            filters = {
                name: values
                for name, values in slicers.items()
                if name in attributes_of(fact)
            }
            yield select_distinct(
                star.select(
                    fact,
                    *fact_attributes,
                    only=filters,
                    date_column=(fact.parent or fact).date_column,
                ),
                fact_attributes,
            )


def _cross_join(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Cross join ``df`` and ``values_df`` by inlining a side that has at most ``MOST_REPEATS`` rows."""
    base_df, small_df = (
        (df, values_df)
        if values_df.count() <= MOST_REPEATS
        else (values_df, materialise(df))
    )
    if small_df is not values_df and small_df.count() > MOST_REPEATS:
        raise ValueError(
            f"{', '.join(values_df.columns)} does not reach the fact behind {', '.join(df.columns)}, and both have "
            f"over {MOST_REPEATS} rows; slice one of them, or ask for them separately"
        )
    return base_df.select(
        "*", F.inline(small_df.agg(F.collect_list(F.struct("*"))).scalar())
    )


def bi_adhoc_measures(
    spark: SparkSession,
    location: str,
    measures: Sequence[str] = (
        "net_sales",
        "gross_margin",
        "online_orders",
        "on_time_rate",
        "total_stock_loss",
    ),
    by: Sequence[str] = ("year", "channel_name", "category"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Run an ad hoc query against the reporting model; see ``evaluate_measures``."""
    return cast_decimals_to_double(
        evaluate_measures(open_star_schema(spark, location), measures, by, slicers)
    )


def bi_monthly_measures(spark: SparkSession, location: str) -> DataFrame:
    """Compute the fifteen headline measures by month across the four facts that share the date dimension."""
    return cast_decimals_to_double(
        evaluate_measures(
            open_star_schema(spark, location), HEADLINE_MEASURES, ["year_month"]
        )
    )


def bi_sliced_delivery(
    spark: SparkSession, location: str, slicers: Slicers = DIGITAL_LOYALTY_SLICERS
) -> DataFrame:
    """Aggregate filtered orders and deliveries by fulfilment center. Orders count once regardless of delivery count."""
    measures = (
        "online_orders",
        "total_online_order_value",
        "fulfilment_rate",
        "deliveries",
        "on_time_rate",
        "avg_delay_hours",
    )
    summary_df = evaluate_measures(
        open_star_schema(spark, location), measures, ["fulfilment_center_name"], slicers
    )
    return cast_decimals_to_double(
        summary_df.withColumn("deliveries", F.zeroifnull("deliveries"))
    )


def bi_channel_category_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Return net sales by channel and product category, with subtotals, the grand total and each row's share of it."""
    sales_df = materialise(
        evaluate_measures(
            open_star_schema(spark, location),
            ["net_sales"],
            ["channel_name", "category"],
        )
    )
    level = F.expr("array('cell', 'channel', 'category', 'total')[int(grouping_id())]")
    cube_df = sales_df.cube("channel_name", "category").agg(
        level.alias("level"), *_build_agg_exprs(["net_sales"])
    )
    share = ratio(F.col("net_sales"), sales_df.select(F.sum("net_sales")).scalar())
    return cast_decimals_to_double(
        cube_df.select(
            "level", "channel_name", "category", "net_sales", share.alias("sales_share")
        )
    )


def bi_stock_loss(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate stock loss by product category, with a drill-down by region and store."""
    by = ["region", "store_name", "category"]
    measures = ["closing_stock", "total_stock_loss", "avg_shrinkage_rate"]
    inventory_df = open_star_schema(spark, location).counted_rows(
        INVENTORY, by, _AMOUNT_COLUMNS, {}
    )
    level = F.expr("if(grouping_id() = 0, 'store', 'category')")
    summary_df = inventory_df.groupingSets([by, ["category"]], *by).agg(
        level.alias("level"), *_build_agg_exprs(measures)
    )
    return cast_decimals_to_double(summary_df.select("level", *by, *measures))
