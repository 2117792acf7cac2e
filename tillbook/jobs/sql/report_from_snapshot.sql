-- uses: imported_sales AS clean_sales_fact
-- uses: sales_overview_page, product_performance_page, customer_segments_page, profit_analysis_page
SELECT
    page, coalesce(year_slicer, tier_slicer) AS slicer, visual, nullif(label, '') AS label,
    customer_id, measure, value
FROM (
    SELECT 'sales_overview_page' AS page, * FROM sales_overview_page
    UNION ALL BY NAME SELECT 'product_performance_page' AS page, * FROM product_performance_page
    UNION ALL BY NAME SELECT 'customer_segments_page' AS page, * FROM customer_segments_page
    UNION ALL BY NAME SELECT 'profit_analysis_page' AS page, * FROM profit_analysis_page
)
