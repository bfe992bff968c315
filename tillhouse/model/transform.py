"""Business rules that turn valid staged rows into dimension members and facts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import date_key
from tillhouse.functions.cleaning import ColumnKind, is_email
from tillhouse.functions.exact import rounded_ratio
from tillhouse.functions.spellings import (
    get_default_value_map,
    build_lowercase_map,
    standardize_value,
)
from tillhouse.model import feeds
from tillhouse.model.feeds import CodedColumn, Feed
from tillhouse.operators.lookup import lookup
from tillhouse.sources.tables import ROW_ID

UNKNOWN = "Unknown"
RATE_PLACES = 4
# After validation, numbers are rounded to ten decimal places, which leaves enough precision for exact sums.
AMOUNT_TYPE = "decimal(25,10)"

GENDERS = {
    "m": "Male",
    "male": "Male",
    "f": "Female",
    "female": "Female",
    "other": "Other",
}
MEMBERSHIP_TIERS = ("Bronze", "Silver", "Gold", "Platinum")
NO_MEMBERSHIP = "None"
# The first birth year of each age band, youngest first.
AGE_BANDS = {2011: "Under 18", 1997: "18-29", 1981: "30-45", 1961: "46-65", 1900: "65+"}

DIGITAL = "Digital / Online"
OFFLINE = "Store / Offline"
# A channel is digital if its lowercased group or name contains one of these keywords.
DIGITAL_GROUP_WORDS = ("online",)
DIGITAL_NAME_WORDS = ("ecommerce", "mobile", "delivery", "click")


def transform(
    valid_df: DataFrame, feed: Feed, value_map: DataFrame | None = None
) -> DataFrame:
    """Standardize coded values, fill in defaults and derive measures and date keys.

    Uses the built-in value mappings if no stored ``value_map`` is given.
    """
    numeric_columns = [
        name for name, kind in feed.raw.kinds.items() if kind is ColumnKind.NUM
    ]
    valid_df = valid_df.withColumns(
        {name: F.expr(f"try_cast({name} AS {AMOUNT_TYPE})") for name in numeric_columns}
    )
    if feed.coded:
        mapped = with_standard_value(valid_df, feed.coded, value_map)
        valid_df = mapped.withColumn(
            feed.coded.column, F.coalesce("standard_value", feed.coded.column)
        )
    return _BUSINESS_RULES[feed](valid_df).drop("standard_value")


def with_standard_value(
    rows: DataFrame, coded: CodedColumn, value_map: DataFrame | None
) -> DataFrame:
    """Add the ``standard_value`` of a coded column, or null for unmapped values."""
    if value_map is None:
        return rows.withColumn(
            "standard_value",
            standardize_value(coded.column, get_default_value_map(coded.group)),
        )
    mappings = value_map.filter(F.col("map_group") == coded.group).selectExpr(
        "raw_value AS _spelling", "standard_value"
    )
    return lookup(
        rows.withColumn("_spelling", F.lower(coded.column)),
        mappings,
        "_spelling",
        ROW_ID,
    ).drop("_spelling")


def _with_defaults(
    rows: DataFrame, unknown: tuple[str, ...] = (), **defaults: str | int
) -> DataFrame:
    defaults = dict.fromkeys(unknown, UNKNOWN) | defaults
    return rows.withColumns(
        {
            name: F.expr(f"coalesce({name}, {value!r})")
            for name, value in defaults.items()
        }
    )


def _rate(numerator: str, denominator: str) -> Column:
    return rounded_ratio(F.expr(numerator), F.expr(denominator), RATE_PLACES)


def _transform_stores(rows: DataFrame) -> DataFrame:
    return _with_defaults(
        rows.withColumn("open_date_key", date_key("open_date")),
        unknown=("store_type", "city", "state", "region"),
        store_name="Unknown Store",
        store_area_sqm=0,
        staff_count=0,
        open_date_key=0,
    )


def _transform_products(rows: DataFrame) -> DataFrame:
    return _with_defaults(
        rows.withColumn(
            "standard_margin_pct", _rate("unit_price - unit_cost", "unit_price")
        ),
        unknown=("brand", "category", "subcategory"),
        product_name="Unknown Product",
        is_active=0,
    )


def _transform_customers(rows: DataFrame) -> DataFrame:
    age_band_cases = " ".join(
        f"WHEN birth_year >= {year} THEN '{band}'" for year, band in AGE_BANDS.items()
    )
    customers = rows.withColumns(
        {
            "gender": standardize_value("gender", GENDERS),
            "birth_year": F.expr("try_cast(birth_year AS int)"),
            "age_group": F.expr(f"CASE {age_band_cases} END"),
            "membership_type": standardize_value(
                "membership_type", build_lowercase_map(MEMBERSHIP_TIERS)
            ),
            "email": F.when(is_email("email"), F.col("email")),
            "join_date_key": date_key("join_date"),
        }
    )
    return _with_defaults(
        customers,
        unknown=("gender", "city", "email"),
        membership_type=NO_MEMBERSHIP,
        join_date_key=0,
    )


def _transform_promotions(rows: DataFrame) -> DataFrame:
    promotions = rows.withColumns(
        {"start_date_key": date_key("start_date"), "end_date_key": date_key("end_date")}
    )
    return _with_defaults(
        promotions, unknown=("promotion_type",), promotion_name="Unknown Promotion"
    )


def _transform_payment_methods(rows: DataFrame) -> DataFrame:
    return _with_defaults(
        rows, unknown=("payment_type", "provider"), is_online_supported=0
    )


def _transform_channels(rows: DataFrame) -> DataFrame:
    is_digital_group = F.lower("channel_group").rlike("|".join(DIGITAL_GROUP_WORDS))
    is_digital_name = F.lower("channel_name").rlike("|".join(DIGITAL_NAME_WORDS))
    channels = rows.withColumn(
        "channel_type",
        F.when(is_digital_group | is_digital_name, DIGITAL).otherwise(OFFLINE),
    )
    return _with_defaults(channels, unknown=("channel_name", "channel_group"))


def _transform_suppliers(rows: DataFrame) -> DataFrame:
    return _with_defaults(
        rows,
        unknown=("supplier_type", "city", "state"),
        supplier_name="Unknown Supplier",
    )


def _transform_fulfilment_centers(rows: DataFrame) -> DataFrame:
    return _with_defaults(
        rows,
        unknown=("city", "state"),
        fulfilment_center_name="Unknown Fulfilment Center",
    )


def _transform_distribution_centers(rows: DataFrame) -> DataFrame:
    return _with_defaults(
        rows,
        unknown=("city", "state"),
        distribution_center_name="Unknown Distribution Center",
    )


def _transform_sales(rows: DataFrame) -> DataFrame:
    net_sales = "gross_sale - discount_amount"
    gross_profit = f"{net_sales} - sales_cost"
    return rows.withColumns(
        {
            "date_key": date_key("transaction_date"),
            "net_sales": F.expr(net_sales),
            "gross_profit": F.expr(gross_profit),
            "gross_margin_pct": _rate(gross_profit, net_sales),
            "discount_pct": F.coalesce(
                _rate("discount_amount", "gross_sale"), F.lit(0)
            ),
        }
    ).withColumnsRenamed(
        {"quantity": "quantity_sold", "gross_sale": "total_sales_amount"}
    )


def _transform_online_orders(rows: DataFrame) -> DataFrame:
    return _with_defaults(rows, fulfilled_flag=0).withColumns(
        {
            "order_date_key": date_key("order_date"),
            "total_order_value": F.expr("order_value + delivery_fee"),
        }
    )


def _transform_inventory(rows: DataFrame) -> DataFrame:
    calculated_stock = "opening_stock + stock_in - stock_out - stock_loss"
    variance = F.expr(f"closing_stock - ({calculated_stock})")
    return rows.withColumns(
        {
            "snapshot_date_key": date_key("snapshot_date"),
            "calculated_closing_stock": F.expr(calculated_stock),
            "stock_variance": variance,
            "stock_variance_abs": F.abs(variance),
            "shrinkage_rate": F.coalesce(
                _rate("stock_loss", "opening_stock + stock_in"), F.lit(0)
            ),
        }
    )


def _transform_deliveries(rows: DataFrame) -> DataFrame:
    days_late = (
        "bigint(greatest(datediff(actual_delivery_date, promised_delivery_date), 0))"
    )
    return _with_defaults(rows, order_accuracy_flag=0).withColumns(
        {
            "promised_date_key": date_key("promised_delivery_date"),
            "actual_date_key": date_key("actual_delivery_date"),
            "delay_minutes": F.expr(f"{days_late} * 24 * 60"),
            "delay_hours": F.expr(f"cast({days_late} * 24 AS decimal(10,0))"),
            "on_time_flag": F.expr(f"int({days_late} = 0)"),
        }
    )


def _transform_purchase_orders(rows: DataFrame) -> DataFrame:
    days_late = "datediff(actual_receipt_date, expected_receipt_date)"
    return rows.withColumns(
        {
            **{
                f"{name}_key": date_key(name)
                for name in feeds.PURCHASE_ORDERS.raw.date_columns
            },
            "fill_rate": _rate("received_qty", "ordered_qty"),
            "receipt_delay_days": F.expr(f"if({days_late} < 0, 0, {days_late})"),
            "late_delivery_flag": F.expr(f"if({days_late} > 0, 1, 0)"),
        }
    )


_BUSINESS_RULES: dict[Feed, Callable[[DataFrame], DataFrame]] = {
    feeds.STORES: _transform_stores,
    feeds.PRODUCTS: _transform_products,
    feeds.CUSTOMERS: _transform_customers,
    feeds.PROMOTIONS: _transform_promotions,
    feeds.PAYMENT_METHODS: _transform_payment_methods,
    feeds.CHANNELS: _transform_channels,
    feeds.SUPPLIERS: _transform_suppliers,
    feeds.FULFILMENT_CENTERS: _transform_fulfilment_centers,
    feeds.DISTRIBUTION_CENTERS: _transform_distribution_centers,
    feeds.SALES: _transform_sales,
    feeds.ONLINE_ORDERS: _transform_online_orders,
    feeds.INVENTORY: _transform_inventory,
    feeds.DELIVERIES: _transform_deliveries,
    feeds.PURCHASE_ORDERS: _transform_purchase_orders,
}
