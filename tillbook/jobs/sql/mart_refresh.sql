-- uses: clean_sales_fact, clv_tiers, rfm_segmentation, product_performance
SELECT mart, mart || '_20250115.csv' AS file_name, n_rows, n_cols, revenue_sum
FROM (
    SELECT 'sales_fact' AS mart, count(*) AS n_rows, 36 AS n_cols, sum(revenue) AS revenue_sum
    FROM clean_sales_fact
    UNION ALL SELECT 'customer_clv', count(*), 15, sum(total_revenue) FROM clv_tiers
    UNION ALL SELECT 'rfm_segmentation', count(*), 11, sum(monetary) FROM rfm_segmentation
    UNION ALL SELECT 'product_performance', count(*), 9, sum(total_revenue) FROM product_performance
)
