-- uses: clean_sales_fact
SELECT
    product_id,
    category,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (is_returned = 1) AS returned_orders,
    100 * returned_orders / orders AS returned_order_pct,
    sum(revenue) AS revenue,
    sum(revenue * is_returned) AS returned_revenue,
    sum(revenue) - returned_revenue AS kept_revenue,
    sum(profit) FILTER (is_returned = 0) AS kept_profit
FROM clean_sales_fact
GROUP BY product_id, category
