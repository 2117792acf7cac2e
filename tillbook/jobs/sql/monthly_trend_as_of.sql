-- uses: costed_items
WITH known AS (
    SELECT * FROM order_updates WHERE changed_at <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
),
orders_then AS (
    SELECT order_id, order_date FROM shop_orders ANTI JOIN known USING (order_id)
    UNION ALL
    SELECT order_id, order_date FROM known
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
        AND change_type <> 'delete'
)
SELECT
    CAST(year(order_date) AS INTEGER) AS year,
    CAST(month(order_date) AS INTEGER) AS month,
    monthname(order_date) AS month_name,
    count(DISTINCT order_id) AS total_orders,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    round(sum(net), 2) AS total_revenue,
    round(sum(gain), 2) AS total_profit
FROM costed_items
JOIN orders_then USING (order_id)
WHERE coalesce(order_date <= DATE '2025-02-01', true)
    AND item_id NOT IN (
        SELECT item_id FROM item_entries WHERE entered_at > TIMESTAMPTZ '2025-02-01 00:00:00+00'
    )
GROUP BY ALL
