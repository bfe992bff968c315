"""Schemas of the raw tables extracted from the retailer's source systems."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tillhouse.functions.cleaning import ColumnKind

TEXT = ColumnKind.TEXT
ID = ColumnKind.ID
DATE = ColumnKind.DATE
NUM = ColumnKind.NUM
INT = ColumnKind.INT
FLAG = ColumnKind.FLAG

# The row's sequence number in the source: unique within its table and never null.
ROW_ID = "source_row_id"
# The date of the extract that delivered the row.
EXTRACT_DATE = "extract_date"


@dataclass(frozen=True, eq=False)
class RawTable:
    """A raw table definition: ``ROW_ID``, ``EXTRACT_DATE`` and the source columns, which are all strings."""

    name: str
    kinds: Mapping[str, ColumnKind]
    optional: bool = False

    @property
    def id_column(self) -> str:
        """The business key column. The source does not enforce its uniqueness."""
        return next(iter(self.kinds))

    @property
    def date_columns(self) -> list[str]:
        return [name for name, kind in self.kinds.items() if kind is DATE]

    @property
    def source_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.kinds)

    @property
    def schema(self) -> str:
        return f"{ROW_ID} bigint, {EXTRACT_DATE} date, {self.source_schema}"


RAW_STORES = RawTable(
    "raw_stores",
    dict(
        store_id=ID,
        store_name=TEXT,
        store_type=TEXT,
        city=TEXT,
        state=ID,
        region=TEXT,
        store_area_sqm=NUM,
        staff_count=INT,
        open_date=DATE,
    ),
)
RAW_PRODUCTS = RawTable(
    "raw_products",
    dict(
        product_id=ID,
        product_name=TEXT,
        brand=TEXT,
        category=TEXT,
        subcategory=TEXT,
        unit_price=NUM,
        unit_cost=NUM,
        is_active=FLAG,
    ),
)
RAW_CUSTOMERS = RawTable(
    "raw_customers",
    dict(
        customer_id=ID,
        gender=TEXT,
        birth_year=INT,
        membership_type=TEXT,
        city=TEXT,
        email=TEXT,
        join_date=DATE,
    ),
)
RAW_PROMOTIONS = RawTable(
    "raw_promotions",
    dict(
        promotion_id=ID,
        promotion_name=TEXT,
        promotion_type=TEXT,
        discount_rate=NUM,
        start_date=DATE,
        end_date=DATE,
    ),
)
RAW_PAYMENT_METHODS = RawTable(
    "raw_payment_methods",
    dict(
        payment_method_id=ID,
        payment_type=TEXT,
        provider=TEXT,
        is_online_supported=FLAG,
    ),
    optional=True,
)
RAW_CHANNELS = RawTable(
    "raw_channels",
    dict(
        channel_id=ID,
        channel_name=TEXT,
        channel_group=TEXT,
        description=TEXT,
    ),
)
RAW_SUPPLIERS = RawTable(
    "raw_suppliers",
    dict(
        supplier_id=ID,
        supplier_name=TEXT,
        supplier_type=TEXT,
        city=TEXT,
        state=ID,
        lead_time_days=INT,
    ),
)
RAW_FULFILMENT_CENTERS = RawTable(
    "raw_fulfilment_centers",
    dict(
        fulfilment_center_id=ID,
        fulfilment_center_name=TEXT,
        city=TEXT,
        state=ID,
        capacity_orders_per_day=INT,
    ),
)
RAW_DISTRIBUTION_CENTERS = RawTable(
    "raw_distribution_centers",
    dict(
        distribution_center_id=ID,
        distribution_center_name=TEXT,
        city=TEXT,
        state=ID,
        warehouse_area_sqm=NUM,
    ),
    optional=True,
)
RAW_SALES = RawTable(
    "raw_sales_transactions",
    dict(
        transaction_id=ID,
        transaction_date=DATE,
        store_id=ID,
        product_id=ID,
        customer_id=ID,
        promotion_id=ID,
        payment_method_id=ID,
        channel_id=ID,
        quantity=NUM,
        unit_price=NUM,
        gross_sale=NUM,
        discount_amount=NUM,
        sales_cost=NUM,
        currency=ID,
    ),
)
RAW_ONLINE_ORDERS = RawTable(
    "raw_online_orders",
    dict(
        online_order_id=ID,
        order_date=DATE,
        customer_id=ID,
        fulfilment_center_id=ID,
        channel_id=ID,
        item_count=INT,
        order_value=NUM,
        delivery_fee=NUM,
        order_status=TEXT,
        fulfilled_flag=FLAG,
    ),
)
RAW_INVENTORY = RawTable(
    "raw_inventory_movements",
    dict(
        inventory_record_id=ID,
        snapshot_date=DATE,
        store_id=ID,
        product_id=ID,
        opening_stock=NUM,
        stock_in=NUM,
        stock_out=NUM,
        stock_loss=NUM,
        closing_stock=NUM,
    ),
)
RAW_DELIVERIES = RawTable(
    "raw_delivery_logs",
    dict(
        delivery_id=ID,
        online_order_id=ID,
        delivery_partner=TEXT,
        promised_delivery_date=DATE,
        actual_delivery_date=DATE,
        delivery_status=TEXT,
        delivery_time_minutes=INT,
        order_accuracy_flag=FLAG,
    ),
)
RAW_PURCHASE_ORDERS = RawTable(
    "raw_purchase_orders",
    dict(
        purchase_order_id=ID,
        purchase_order_date=DATE,
        supplier_id=ID,
        distribution_center_id=ID,
        product_id=ID,
        ordered_qty=NUM,
        received_qty=NUM,
        purchase_amount=NUM,
        expected_receipt_date=DATE,
        actual_receipt_date=DATE,
        po_status=TEXT,
    ),
)

RAW_TABLES = (
    RAW_STORES,
    RAW_PRODUCTS,
    RAW_CUSTOMERS,
    RAW_PROMOTIONS,
    RAW_PAYMENT_METHODS,
    RAW_CHANNELS,
    RAW_SUPPLIERS,
    RAW_FULFILMENT_CENTERS,
    RAW_DISTRIBUTION_CENTERS,
    RAW_SALES,
    RAW_ONLINE_ORDERS,
    RAW_INVENTORY,
    RAW_DELIVERIES,
    RAW_PURCHASE_ORDERS,
)
