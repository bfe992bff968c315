SELECT * EXCLUDE (full_date) REPLACE (
    ordered_qty::DOUBLE AS ordered_qty, received_qty::DOUBLE AS received_qty, fill_rate::DOUBLE AS fill_rate,
    purchase_amount::DOUBLE AS purchase_amount)
FROM purchase_facts
