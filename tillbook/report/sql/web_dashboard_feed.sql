-- uses: selected_sales, sales_page_by_region, product_page_by_region, profit_page_by_region
SELECT 'sales_overview_page' AS page, * FROM sales_page_by_region
UNION ALL
SELECT 'product_performance_page', * FROM product_page_by_region
UNION ALL
SELECT 'profit_analysis_page', * FROM profit_page_by_region
UNION ALL
SELECT 'customers', region_slicer, year_slicer, 'age_group', age_group, 'revenue', sum(revenue)
FROM selected_sales
GROUP BY region_slicer, year_slicer, age_group
UNION ALL
SELECT
    'customers', region_slicer, year_slicer, 'gender', gender, 'customers',
    count(DISTINCT customer_id)
FROM selected_sales
GROUP BY region_slicer, year_slicer, gender
