WITH gaps AS (
    SELECT
        *,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (
        SELECT DISTINCT customer_id, order_date
        FROM shop_orders SEMI JOIN shop_customers USING (customer_id)
        WHERE order_date IS NOT NULL
    )
)
SELECT
    customer_id,
    count(gap) AS n_gaps,
    avg(gap) AS mean_gap_days,
    quantile_cont(gap, 0.5) AS median_gap_days,
    CAST(max(gap) AS INTEGER) AS max_gap_days,
    CAST(DATE '2024-12-31' - max(order_date) AS INTEGER) AS recency_days
FROM gaps
GROUP BY customer_id
HAVING n_gaps > 0
