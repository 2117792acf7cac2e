SELECT
    return_id, r.order_id, return_date, order_date, customer_id,
    CAST(return_date - order_date AS INTEGER) AS days_to_return,
    CASE
        WHEN days_to_return > 30 THEN 'late'
        WHEN days_to_return >= 0 THEN 'in_window'
        WHEN days_to_return < 0 THEN 'before_order'
        WHEN o.order_id IS NOT NULL THEN 'undated'
        ELSE 'unmatched'
    END AS status
FROM order_returns AS r
LEFT JOIN shop_orders AS o ON o.order_id = r.order_id
