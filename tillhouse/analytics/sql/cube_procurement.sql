SELECT purchase_order_id, full_date AS purchase_order_date, year, quarter, quarter_name, month, month_name, year_month,
       supplier_id, supplier_name, supplier_type, distribution_center_id, product_id, product_name, category,
       COLUMNS('qty|fill_rate|amount')::DOUBLE, late_delivery_flag, receipt_delay_days, po_status
FROM purchase_facts
JOIN calendar_days USING (full_date)
JOIN supplier_members USING (supplier_id)
JOIN product_members USING (product_id)
