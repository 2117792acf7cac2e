-- DuckDB divides decimals as floats, so rounded quotients are worked out in whole numbers.
-- uses: costed_items
WITH lines AS (
    SELECT
        *,
        CAST((exact_price - cost_price) * 10000 AS HUGEINT) AS n,
        NULLIF(CAST(cost_price * 100 AS HUGEINT), 0) AS d
    FROM costed_items
)
SELECT
    order_id, order_date, ship_date, ship_mode, region,
    CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(month(order_date) AS INTEGER) AS order_month,
    monthname(order_date) AS month_name,
    CAST(quarter(order_date) AS INTEGER) AS order_quarter,
    CAST(ship_date - order_date AS INTEGER) AS shipping_days,
    customer_id, customer_name, gender, age, city, state, segment,
    product_id, product_name, category, sub_category, brand, cost_price,
    quantity, unit_price AS selling_price, discount,
    CAST(round(exact_price, 2) AS DECIMAL(20, 2)) AS net_price,
    CAST(round(net, 2) AS DECIMAL(20, 2)) AS revenue,
    CAST(quantity * CAST(cost_price AS DECIMAL(20, 2)) AS DECIMAL(20, 2)) AS total_cost,
    CAST(round(gain, 2) AS DECIMAL(20, 2)) AS profit,
    CAST(sign(n * d) * ((abs(n) * 200 + abs(d)) // (2 * abs(d))) AS DECIMAL(20, 0)) * 0.01
        AS profit_margin_pct,
    IF(return_id IS NULL, 'Completed', 'Returned') AS order_status
FROM lines
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
LEFT JOIN order_returns USING (order_id)
