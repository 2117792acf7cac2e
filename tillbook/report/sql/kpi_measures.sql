-- uses: clean_sales_fact
SELECT
    coalesce(
        nullif(
            concat_ws(
                ',',
                IF(grouping(order_year) = 0, 'order_year', NULL),
                IF(grouping(region) = 0, 'region', NULL),
                IF(grouping(segment) = 0, 'segment', NULL),
                IF(grouping(category) = 0, 'category', NULL)
            ),
            ''
        ),
        'none'
    ) AS grouped_by,
    order_year, region, segment, category,
    sum(revenue) AS total_revenue,
    sum(profit) AS total_profit,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    total_revenue / total_orders AS avg_order_value,
    coalesce(100 * total_profit / nullif(total_revenue, 0), 0) AS avg_profit_margin_pct,
    100 * sum(is_returned) / total_orders AS return_rate_pct
FROM clean_sales_fact
GROUP BY CUBE (order_year, region, segment, category)
HAVING count(*) > 0
