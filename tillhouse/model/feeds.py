"""Row-level validation rules for each raw table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tillhouse.sources import tables
from tillhouse.sources.tables import RawTable

EARLIEST_BIRTH_YEAR = 1900
LATEST_BIRTH_YEAR = 2026


@dataclass(frozen=True)
class Rule:
    """A validation rule: a row fails with ``fault`` if the SQL predicate ``broken`` holds on its cleaned ``columns``."""

    fault: str
    broken: str
    columns: tuple[str, ...]


def required(column: str) -> Rule:
    return Rule(f"missing {column}", f"{column} IS NULL", (column,))


def parseable(column: str) -> Rule:
    return Rule(f"invalid {column}", f"{column} IS NULL", (column,))


def not_negative(column: str, called: str | None = None) -> Rule:
    return Rule(
        f"invalid {called or column}", f"{column} IS NULL OR {column} < 0", (column,)
    )


def in_range(column: str, min_value: int, max_value: int) -> Rule:
    return Rule(
        f"invalid {column}",
        f"{column} IS NULL OR {column} < {min_value} OR {column} > {max_value}",
        (column,),
    )


def not_above(column: str, limit_column: str, message: str) -> Rule:
    return Rule(message, f"{column} > {limit_column}", (column, limit_column))


@dataclass(frozen=True)
class CodedColumn:
    """A column whose values are standardised using one group of the value map."""

    column: str
    group: str
    is_status: bool = False


def status(column: str) -> CodedColumn:
    return CodedColumn(column, column, is_status=True)


@dataclass(frozen=True, eq=False)
class Feed:
    """Ingestion settings for loading a raw table into the warehouse.

    Besides passing ``rules``, each row needs an id that does not duplicate an earlier row's. Invalid rows count as
    earlier rows unless ``faulty_rows_claim_ids`` is false, which lets a rejected row be corrected and resubmitted.
    ``repairs`` are SQL expressions that replace cleaned columns before validation.
    """

    name: str
    raw: RawTable
    rules: tuple[Rule, ...] = ()
    repairs: Mapping[str, str] = field(default_factory=dict)
    coded: CodedColumn | None = None
    faulty_rows_claim_ids: bool = True

    @property
    def id_column(self) -> str:
        return self.raw.id_column

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def transform_table(self) -> str:
        return f"trf_{self.name}"


STORES = Feed(
    "stores",
    tables.RAW_STORES,
    repairs={
        name: f"CASE WHEN {name} >= 0 THEN {name} END"
        for name in ("store_area_sqm", "staff_count")
    },
    coded=CodedColumn("store_type", "store_type"),
)
PRODUCTS = Feed(
    "products",
    tables.RAW_PRODUCTS,
    rules=(not_negative("unit_price"), not_negative("unit_cost")),
    coded=CodedColumn("category", "product_category"),
)
CUSTOMERS = Feed(
    "customers",
    tables.RAW_CUSTOMERS,
    rules=(in_range("birth_year", EARLIEST_BIRTH_YEAR, LATEST_BIRTH_YEAR),),
)
PROMOTIONS = Feed(
    "promotions",
    tables.RAW_PROMOTIONS,
    rules=(
        not_negative("discount_rate"),
        parseable("start_date"),
        parseable("end_date"),
        not_above("start_date", "end_date", "end_date before start_date"),
    ),
    coded=CodedColumn("promotion_type", "promotion_type"),
)
PAYMENT_METHODS = Feed("payment_methods", tables.RAW_PAYMENT_METHODS)
CHANNELS = Feed(
    "channels", tables.RAW_CHANNELS, coded=CodedColumn("channel_name", "channel_name")
)
SUPPLIERS = Feed(
    "suppliers", tables.RAW_SUPPLIERS, rules=(not_negative("lead_time_days"),)
)
FULFILMENT_CENTERS = Feed(
    "fulfilment_centers",
    tables.RAW_FULFILMENT_CENTERS,
    rules=(not_negative("capacity_orders_per_day", called="capacity"),),
)
DISTRIBUTION_CENTERS = Feed(
    "distribution_centers",
    tables.RAW_DISTRIBUTION_CENTERS,
    rules=(not_negative("warehouse_area_sqm"),),
)

SALES = Feed(
    "sales",
    tables.RAW_SALES,
    rules=(
        parseable("transaction_date"),
        *map(not_negative, ("quantity", "gross_sale", "discount_amount")),
        not_above("discount_amount", "gross_sale", "discount exceeds gross_sale"),
        not_negative("sales_cost"),
    ),
    repairs={
        "discount_amount": "coalesce(discount_amount, 0)",
        "currency": "if(currency = 'USD', 'USD', 'AUD')",
    },
)
ONLINE_ORDERS = Feed(
    "online_orders",
    tables.RAW_ONLINE_ORDERS,
    rules=(
        parseable("order_date"),
        *map(not_negative, ("item_count", "order_value", "delivery_fee")),
    ),
    coded=status("order_status"),
)
INVENTORY = Feed(
    "inventory",
    tables.RAW_INVENTORY,
    rules=(
        parseable("snapshot_date"),
        *map(
            not_negative,
            ("opening_stock", "stock_in", "stock_out", "stock_loss", "closing_stock"),
        ),
    ),
    repairs={"stock_loss": "coalesce(stock_loss, 0)"},
    faulty_rows_claim_ids=False,
)
DELIVERIES = Feed(
    "delivery",
    tables.RAW_DELIVERIES,
    rules=(
        required("online_order_id"),
        parseable("promised_delivery_date"),
        parseable("actual_delivery_date"),
        not_negative("delivery_time_minutes"),
    ),
    repairs={"delivery_partner": "coalesce(delivery_partner, 'Unknown')"},
    coded=status("delivery_status"),
    faulty_rows_claim_ids=False,
)
PURCHASE_ORDERS = Feed(
    "procurement",
    tables.RAW_PURCHASE_ORDERS,
    rules=(
        parseable("purchase_order_date"),
        *map(not_negative, ("ordered_qty", "received_qty", "purchase_amount")),
    ),
    coded=status("po_status"),
    faulty_rows_claim_ids=False,
)

MASTER_FEEDS = (
    STORES,
    PRODUCTS,
    CUSTOMERS,
    PROMOTIONS,
    PAYMENT_METHODS,
    CHANNELS,
    SUPPLIERS,
    FULFILMENT_CENTERS,
    DISTRIBUTION_CENTERS,
)
TRANSACTION_FEEDS = (SALES, ONLINE_ORDERS, INVENTORY, DELIVERIES, PURCHASE_ORDERS)
FEEDS = TRANSACTION_FEEDS + MASTER_FEEDS
