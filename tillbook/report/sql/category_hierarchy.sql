-- uses: clean_sales_fact
SELECT
    CASE grouping(category, sub_category)
        WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category' ELSE 'total'
    END AS level,
    category,
    sub_category,
    sum(revenue) AS revenue
FROM clean_sales_fact
GROUP BY ROLLUP (category, sub_category)
HAVING count(*) > 0
