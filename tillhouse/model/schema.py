"""Star schema definitions: dimensions, facts and their relationships."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tillhouse.model import feeds
from tillhouse.model.feeds import Feed
from tillhouse.model.transform import OFFLINE, UNKNOWN

UNKNOWN_ID = "UNKNOWN"
UNKNOWN_KEY = 0
CALENDAR_TABLE = "dim_date"
# Facts are partitioned by the month of their own date column, as the integer yyyymm.
MONTH_KEY = "month_key"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table of master data with surrogate keys.

    ``unknown_member`` maps each attribute to its value in the unknown member (key 0), which all failed
    lookups resolve to. A change in a ``tracked`` attribute creates a new version (SCD Type 2); a dimension with
    no tracked attributes keeps each member as first loaded (SCD Type 0). ``report_names`` aliases the attributes
    whose names would be ambiguous when joined to a fact or another dimension.
    """

    name: str
    feed: Feed
    unknown_member: Mapping[str, object]
    tracked: tuple[str, ...] = ()
    report_names: Mapping[str, str] = field(default_factory=dict)
    unknown_id: str = UNKNOWN_ID
    reference_required: bool = True

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def id_column(self) -> str:
        return self.feed.id_column

    @property
    def unknown_values(self) -> dict[str, object]:
        return {self.id_column: self.unknown_id, **self.unknown_member}

    @property
    def columns(self) -> list[str]:
        """The business key and attribute columns."""
        return list(self.unknown_values)

    @property
    def report_columns(self) -> dict[str, str]:
        """A mapping from report column names to the dimension's column names."""
        return {
            self.report_names.get(column, column): column for column in self.columns
        }


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table, the dimensions it references, and its ``required`` dates and measures.

    A fact with a ``parent`` keeps only the rows whose parent row is loaded. The parent's date, foreign keys and
    ``from_parent`` columns are denormalised into it; loaded facts are immutable, so reports never need to join the two.
    """

    table: str
    key: str
    feed: Feed
    date_column: str
    dimensions: tuple[Dimension, ...] = ()
    parent: Fact | None = None
    from_parent: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.feed.id_column

    @property
    def id_table(self) -> str:
        """The name of the bucketed table that stores this fact's ids and the columns that child facts inherit."""
        return f"{self.table.removeprefix('fact_')}_ids"

    @property
    def reachable_dimensions(self) -> tuple[Dimension, ...]:
        return self.dimensions + (self.parent.dimensions if self.parent else ())

    def inherited_columns(self, parent_columns: Sequence[str]) -> list[str]:
        """Return the parent's id column and the columns this fact inherits, limited to those in ``parent_columns``."""
        parent = self.parent
        foreign_keys = [
            column
            for dimension in parent.dimensions
            for column in (dimension.key, dimension.id_column)
        ]
        candidates = (
            parent.id_column,
            parent.key,
            parent.date_column,
            *foreign_keys,
            *self.from_parent,
        )
        return [column for column in candidates if column in parent_columns]


STORE = Dimension(
    "store",
    feeds.STORES,
    dict(
        store_name="Unknown Store",
        store_type=UNKNOWN,
        city=UNKNOWN,
        state=UNKNOWN,
        region=UNKNOWN,
        store_area_sqm=0,
        staff_count=0,
        open_date_key=0,
    ),
    tracked=(
        "store_name",
        "store_type",
        "city",
        "state",
        "region",
        "store_area_sqm",
        "staff_count",
    ),
    report_names={"city": "store_city", "state": "store_state"},
)
PRODUCT = Dimension(
    "product",
    feeds.PRODUCTS,
    dict(
        product_name="Unknown Product",
        brand=UNKNOWN,
        category=UNKNOWN,
        subcategory=UNKNOWN,
        unit_price=0,
        unit_cost=0,
        is_active=0,
        standard_margin_pct=None,
    ),
    tracked=(
        "product_name",
        "brand",
        "category",
        "subcategory",
        "unit_price",
        "unit_cost",
        "is_active",
    ),
    report_names={"unit_price": "list_price"},
)
CUSTOMER = Dimension(
    "customer",
    feeds.CUSTOMERS,
    dict(
        gender=UNKNOWN,
        birth_year=None,
        age_group=UNKNOWN,
        membership_type=UNKNOWN,
        city=UNKNOWN,
        email=UNKNOWN,
        join_date_key=0,
    ),
    tracked=("gender", "birth_year", "age_group", "membership_type", "city", "email"),
    report_names={"city": "customer_city"},
)
SUPPLIER = Dimension(
    "supplier",
    feeds.SUPPLIERS,
    dict(
        supplier_name="Unknown Supplier",
        supplier_type=UNKNOWN,
        city=UNKNOWN,
        state=UNKNOWN,
        lead_time_days=0,
    ),
    tracked=("supplier_name", "supplier_type", "city", "state", "lead_time_days"),
    report_names={"city": "supplier_city", "state": "supplier_state"},
)
PROMOTION = Dimension(
    "promotion",
    feeds.PROMOTIONS,
    dict(
        promotion_name="No Promotion",
        promotion_type="None",
        discount_rate=0,
        start_date_key=0,
        end_date_key=0,
    ),
    unknown_id="NONE",
    reference_required=False,
)
PAYMENT_METHOD = Dimension(
    "payment_method",
    feeds.PAYMENT_METHODS,
    dict(payment_type=UNKNOWN, provider=UNKNOWN, is_online_supported=0),
)
CHANNEL = Dimension(
    "channel",
    feeds.CHANNELS,
    dict(
        channel_name=UNKNOWN,
        channel_group=UNKNOWN,
        description="Unknown channel",
        channel_type=OFFLINE,
    ),
)
FULFILMENT_CENTER = Dimension(
    "fulfilment_center",
    feeds.FULFILMENT_CENTERS,
    dict(
        fulfilment_center_name="Unknown Fulfilment Center",
        city=UNKNOWN,
        state=UNKNOWN,
        capacity_orders_per_day=0,
    ),
    report_names={"city": "fulfilment_city", "state": "fulfilment_state"},
)
DISTRIBUTION_CENTER = Dimension(
    "distribution_center",
    feeds.DISTRIBUTION_CENTERS,
    dict(
        distribution_center_name="Unknown Distribution Center",
        city=UNKNOWN,
        state=UNKNOWN,
        warehouse_area_sqm=0,
    ),
    report_names={"city": "distribution_city", "state": "distribution_state"},
)

HISTORY_DIMENSIONS = (STORE, PRODUCT, CUSTOMER, SUPPLIER)
DIMENSIONS = (
    *HISTORY_DIMENSIONS,
    PROMOTION,
    PAYMENT_METHOD,
    CHANNEL,
    FULFILMENT_CENTER,
    DISTRIBUTION_CENTER,
)

SALES = Fact(
    "fact_sales",
    "sales_key",
    feeds.SALES,
    "transaction_date",
    (STORE, PRODUCT, CUSTOMER, PROMOTION, PAYMENT_METHOD, CHANNEL),
    required=(
        "date_key",
        "quantity_sold",
        "total_sales_amount",
        "discount_amount",
        "net_sales",
        "sales_cost",
        "gross_profit",
    ),
)
ORDERS = Fact(
    "fact_online_orders",
    "online_order_key",
    feeds.ONLINE_ORDERS,
    "order_date",
    (CUSTOMER, FULFILMENT_CENTER, CHANNEL),
    required=("order_date_key", "item_count", "order_value", "total_order_value"),
)
INVENTORY = Fact(
    "fact_inventory_daily",
    "inventory_key",
    feeds.INVENTORY,
    "snapshot_date",
    (STORE, PRODUCT),
    required=(
        "snapshot_date_key",
        "opening_stock",
        "stock_in",
        "stock_out",
        "stock_loss",
        "closing_stock",
        "calculated_closing_stock",
        "stock_variance",
        "stock_variance_abs",
    ),
)
DELIVERIES = Fact(
    "fact_delivery_performance",
    "delivery_key",
    feeds.DELIVERIES,
    "actual_delivery_date",
    parent=ORDERS,
    from_parent=("order_status", "item_count"),
    required=(
        "promised_date_key",
        "actual_date_key",
        "delay_minutes",
        "delay_hours",
        "on_time_flag",
    ),
)
PROCUREMENT = Fact(
    "fact_procurement",
    "procurement_key",
    feeds.PURCHASE_ORDERS,
    "purchase_order_date",
    (SUPPLIER, DISTRIBUTION_CENTER, PRODUCT),
    required=(
        "purchase_order_date_key",
        "ordered_qty",
        "received_qty",
        "purchase_amount",
    ),
)

FACTS = (SALES, ORDERS, INVENTORY, DELIVERIES, PROCUREMENT)
