-- Every report measure with no slicer set.
-- uses: clean_sales_fact, customer_measures
WITH sales AS (
    SELECT
        sum(revenue) AS total_revenue,
        sum(profit) AS total_profit,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_id) AS total_customers,
        CAST(sum(quantity) AS BIGINT) AS total_units_sold,
        coalesce(total_revenue / nullif(total_orders, 0), 0) AS avg_order_value,
        coalesce(100 * total_profit / nullif(total_revenue, 0), 0) AS avg_profit_margin_pct,
        coalesce(100 * sum(is_returned) / nullif(total_orders, 0), 0) AS return_rate_pct,
        sum(total_cost) AS total_cost,
        sum(revenue) FILTER (order_year IN (2022, 2023)) AS revenue_py,
        coalesce(100 * (total_revenue - revenue_py) / nullif(revenue_py, 0), 0)
            AS yoy_revenue_growth_pct,
        sum(profit) FILTER (order_year IN (2022, 2023)) AS profit_py,
        coalesce(100 * (total_profit - profit_py) / nullif(profit_py, 0), 0)
            AS yoy_profit_growth_pct,
        count(DISTINCT order_id) FILTER (order_year IN (2022, 2023)) AS orders_py,
        coalesce(100 * (total_orders - orders_py) / nullif(orders_py, 0), 0)
            AS yoy_orders_growth_pct,
        sum(revenue) FILTER (month_year = '2024-12') AS revenue_mtd,
        sum(revenue) FILTER (order_year = 2024 AND order_quarter = 4) AS revenue_qtd,
        sum(revenue) FILTER (order_year = 2024) AS revenue_ytd,
        sum(profit) FILTER (order_year = 2024) AS profit_ytd
    FROM clean_sales_fact
),
best_products AS (
    SELECT sum(revenue) AS revenue FROM clean_sales_fact GROUP BY product_name
    QUALIFY rank() OVER (ORDER BY sum(revenue) DESC) <= 5
),
best_customers AS (
    SELECT sum(revenue) AS revenue FROM clean_sales_fact GROUP BY customer_name
    QUALIFY rank() OVER (ORDER BY sum(revenue) DESC) = 1
)
SELECT
    sales.*,
    (SELECT sum(revenue) FROM best_products) AS top_products_revenue,
    (SELECT sum(revenue) FROM best_customers) AS top_customer_revenue,
    everybody.* EXCLUDE (level, segment, customers)
FROM sales
POSITIONAL JOIN (SELECT * FROM customer_measures WHERE level = 'total') AS everybody
