-- uses: priced_items, duplicate_customer_groups
WITH people AS (
    SELECT
        group_id AS customer_id,
        group_size AS n_accounts,
        count(DISTINCT order_id) AS orders,
        count(net) AS lines,
        round(sum(net), 2) AS revenue,
        CAST(sum(net) * 10000 AS HUGEINT) AS n,
        min(order_date) AS first_day,
        max(order_date) AS last_day
    FROM priced_items
    JOIN shop_orders USING (order_id)
    JOIN duplicate_customer_groups USING (customer_id)
    GROUP BY group_id, group_size
)
SELECT
    customer_id, customer_name, segment, city, state, gender, age,
    orders AS total_orders,
    revenue AS total_revenue,
    CAST(sign(n) * ((abs(n) + 50 * lines) // (100 * lines)) AS DECIMAL(20, 0)) * 0.01
        AS avg_order_value,
    first_day AS first_order_date,
    last_day AS last_order_date,
    CAST(last_day - first_day AS INTEGER) AS customer_lifespan_days,
    CAST(sign(n) * ((abs(n) + 50 * orders) // (100 * orders)) AS DECIMAL(20, 0)) * 0.01
        AS clv_estimate,
    n_accounts
FROM people
JOIN shop_customers USING (customer_id)
