-- Each buyer's unrounded totals.
-- uses: priced_items
SELECT
    customer_id,
    count(DISTINCT order_id) AS orders,
    count(net) AS lines,
    sum(net) AS net,
    sum(quantity * CAST(unit_price AS DECIMAL(20, 2))) AS gross,
    min(order_date) AS first_day,
    max(order_date) AS last_day
FROM priced_items
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
GROUP BY customer_id
