-- Each buyer's unrounded totals at the calendar's quarter ends and at the end of November 2024.
-- uses: priced_items
WITH lines AS (
    SELECT
        customer_id, order_id, order_date, net,
        unnest(
            [last_day(DATE '2022-03-01' + to_months(3 * n)) FOR n IN range(12)]
                || [DATE '2024-11-30']
        ) AS as_of
    FROM priced_items
    JOIN shop_orders USING (order_id)
    JOIN shop_customers USING (customer_id)
)
SELECT
    as_of,
    customer_id,
    count(DISTINCT order_id) AS orders,
    sum(net) AS net,
    max(order_date) AS last_day
FROM lines
WHERE order_date <= as_of
GROUP BY ALL
