-- uses: clean_sales_fact, clv_tiers, rfm_segmentation
SELECT
    clv_tier,
    rfm_segment,
    sum(revenue) AS total_revenue,
    sum(profit) AS total_profit,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    sum(revenue) / count(DISTINCT order_id) AS avg_order_value,
    coalesce(100 * sum(profit) / nullif(sum(revenue), 0), 0) AS avg_profit_margin_pct,
    100 * sum(is_returned) / count(DISTINCT order_id) AS return_rate_pct
FROM clean_sales_fact AS f
JOIN clv_tiers USING (customer_id)
JOIN rfm_segmentation USING (customer_id)
WHERE order_year IN (2023, 2024)
    AND region IN ('Coast', 'Highlands')
    AND f.segment IN ('Consumer', 'Corporate')
    AND category IN ('Apparel', 'Gadgets', 'Pantry')
    AND clv_tier IN ('Silver', 'Gold', 'Platinum')
    AND rfm_segment IN ('Champions', 'Loyal Customers', 'At Risk')
GROUP BY ALL
