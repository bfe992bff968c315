"""A synthetic retail dataset small enough to calculate expected results by hand."""


def _parse_rows(header: str, *lines: str) -> list[dict]:
    return [dict(zip(header.split(), line.split(), strict=True)) for line in lines]


TINY_SHOP = {
    "raw_stores": _parse_rows(
        "store_id store_name region", "s1 Quay North", "s2 Hill South"
    ),
    "raw_products": _parse_rows(
        "product_id category unit_price unit_cost", "p1 Dairy 5 3", "p2 Bakery 4 1"
    ),
    "raw_customers": _parse_rows(
        "customer_id birth_year membership_type", "c1 1990 Gold", "c2 1950 Silver"
    ),
    "raw_channels": _parse_rows(
        "channel_id channel_name channel_group",
        "h1 Store Offline",
        "h2 eCommerce Online",
        "h3 Phone Online",
    ),
    "raw_fulfilment_centers": _parse_rows(
        "fulfilment_center_id fulfilment_center_name capacity_orders_per_day",
        "f1 Depot 9",
    ),
    "raw_suppliers": _parse_rows(
        "supplier_id supplier_name lead_time_days", "u1 Farm 2"
    ),
    "raw_sales_transactions": _parse_rows(
        "transaction_id transaction_date store_id product_id customer_id channel_id quantity gross_sale "
        "discount_amount sales_cost",
        "t1 2025-01-02 s1 p1 c1 h1 2 110 10 60",
        "t2 2025-01-03 s1 p2 c2 h1 1  50  0 45",
        "t3 2025-02-01 s2 p1 c1 h2 3 200 50 75",
    ),
    "raw_online_orders": _parse_rows(
        "online_order_id order_date customer_id fulfilment_center_id channel_id item_count order_value delivery_fee "
        "order_status fulfilled_flag",
        "o1 2025-01-30 c1 f1 h2 1 40 5 fulfilled y",
        "o2 2025-02-02 c2 f1 h2 2 20 0 fulfilled y",
        "o3 2025-02-03 c2 f1 h3 1 10 5 cancelled n",
    ),
    "raw_delivery_logs": _parse_rows(
        "delivery_id online_order_id delivery_partner promised_delivery_date actual_delivery_date delivery_status "
        "delivery_time_minutes order_accuracy_flag",
        "d1 o1 Van  2025-02-01 2025-02-01 delivered 30 y",
        "d2 o1 Van  2025-02-01 2025-02-03 delivered 40 n",
        "d3 o2 Bike 2025-02-05 2025-02-04 delivered 20 y",
        "d4 o9 Bike 2025-02-05 2025-02-09 delivered 20 y",
    ),
    "raw_inventory_movements": _parse_rows(
        "inventory_record_id snapshot_date store_id product_id opening_stock stock_in stock_out "
        "stock_loss closing_stock",
        "i1 2025-01-05 s1 p1 80 20 30 5 62",
        "i2 2025-02-05 s1 p1 62 38 10 1 90",
    ),
    "raw_purchase_orders": _parse_rows(
        "purchase_order_id purchase_order_date supplier_id product_id ordered_qty received_qty purchase_amount "
        "expected_receipt_date actual_receipt_date",
        "b1 2025-01-01 u1 p1 10 5 30 2025-01-03 2025-01-04",
        "b2 2025-01-08 u1 p2 20 20 20 2025-01-10 2025-01-10",
    ),
}
