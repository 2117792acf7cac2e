-- Each clean fact row, once for every year and region choice that selects it.
-- uses: clean_sales_fact
SELECT *, unnest(IF(region IS NULL, [NULL], [NULL, region])) AS region_slicer
FROM (
    SELECT *, 'All' AS year_slicer FROM clean_sales_fact
    UNION ALL
    SELECT *, CAST(order_year AS VARCHAR) FROM clean_sales_fact
    WHERE order_year BETWEEN 2022 AND 2024
)
