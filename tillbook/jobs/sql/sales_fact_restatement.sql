-- Only the order's own columns can change, so its fact rows are compared through them.
-- uses: costed_items, orders_upsert
WITH per_order AS (
    SELECT order_id, count(*) AS n_rows, sum(round(net, 2)) AS revenue
    FROM costed_items
    LEFT JOIN order_returns USING (order_id)
    GROUP BY order_id
),
headers AS (
    SELECT * EXCLUDE (side), bool_or(side = 'before') AS was, bool_or(side = 'after') AS now
    FROM (
        SELECT *, 'before' AS side FROM shop_orders
        UNION ALL
        SELECT * EXCLUDE (last_update_id), 'after' FROM orders_upsert
    )
    GROUP BY ALL
)
SELECT
    strftime(order_date, '%Y-%m') AS month_year,
    CAST(coalesce(sum(n_rows) FILTER (was), 0) AS BIGINT) AS rows_before,
    CAST(coalesce(sum(n_rows) FILTER (now), 0) AS BIGINT) AS rows_after,
    sum(revenue) FILTER (was) AS revenue_before,
    sum(revenue) FILTER (now) AS revenue_after,
    count(DISTINCT order_id) FILTER (was <> now) AS orders_changed
FROM headers
JOIN per_order USING (order_id)
SEMI JOIN shop_customers USING (customer_id)
GROUP BY ALL
