-- uses: costed_items
SELECT
    order_date,
    count(DISTINCT order_id) AS total_orders,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    round(sum(net), 2) AS total_revenue,
    round(sum(gain), 2) AS total_profit
FROM costed_items
JOIN shop_orders USING (order_id)
GROUP BY order_date
