-- uses: buyer_totals
SELECT
    customer_id, customer_name, segment, city, state, gender, age,
    orders AS total_orders,
    CAST(round(net, 2) AS DECIMAL(20, 2)) AS total_revenue,
    CAST(sign(n) * ((abs(n) + 50 * lines) // (100 * lines)) AS DECIMAL(20, 0)) * 0.01
        AS avg_order_value,
    first_day AS first_order_date,
    last_day AS last_order_date,
    CAST(last_day - first_day AS INTEGER) AS customer_lifespan_days,
    CAST(sign(n) * ((abs(n) + 50 * orders) // (100 * orders)) AS DECIMAL(20, 0)) * 0.01
        AS clv_estimate
FROM (SELECT *, CAST(net * 10000 AS HUGEINT) AS n FROM buyer_totals)
JOIN shop_customers USING (customer_id)
