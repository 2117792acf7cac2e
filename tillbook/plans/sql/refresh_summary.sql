-- uses: clean_sales_fact, clv_tiers
SELECT
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS total_orders,
    sum(revenue) AS total_revenue,
    sum(profit) AS total_profit,
    avg(profit_margin_pct) AS avg_profit_margin_pct,
    count(DISTINCT customer_id) AS total_customers,
    (SELECT max(clv_estimate) FROM clv_tiers) AS top_customer_clv,
    100 * avg(is_returned) AS return_rate_pct,
    coalesce(string_agg(DISTINCT category, ', ' ORDER BY category), '') AS categories
FROM clean_sales_fact
