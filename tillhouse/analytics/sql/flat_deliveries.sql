-- Each delivery with all that is known of its order; the calendar columns are those of the order's day.
SELECT * FROM load_fact_delivery_performance JOIN flat_orders USING (online_order_id)
