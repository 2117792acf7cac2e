-- uses: clean_sales_fact, clv_tiers, rfm_segmentation, product_performance, date_table
SELECT
    order_id, order_date, customer_id, product_id, quantity, selling_price, discount, revenue,
    clv_estimate, clv_tier, rfm_score, rfm_segment,
    p.total_revenue AS product_revenue,
    p.profit_margin_pct AS product_margin_pct,
    d.year AS calendar_year,
    d.quarter AS calendar_quarter,
    d.month_year AS calendar_month
FROM clean_sales_fact
LEFT JOIN clv_tiers USING (customer_id)
LEFT JOIN rfm_segmentation USING (customer_id)
LEFT JOIN product_performance AS p USING (product_id)
LEFT JOIN date_table AS d ON order_date = calendar_date
