-- The totals of every year and region choice, even an empty one, beside the prior year's.
-- uses: clean_sales_fact, selected_sales
WITH choices AS (
    SELECT
        region_slicer,
        unnest(['2022', '2023', '2024', 'All']) AS year_slicer,
        unnest([[], ['2022'], ['2023'], ['2022', '2023']]) AS prior_years
    FROM (SELECT region AS region_slicer FROM clean_sales_fact UNION SELECT NULL)
),
sold AS (
    SELECT
        region_slicer,
        year_slicer,
        sum(revenue) AS revenue,
        sum(total_cost) AS cost,
        sum(profit) AS profit,
        count(DISTINCT order_id) AS orders,
        sum(is_returned) AS returned_lines
    FROM selected_sales
    GROUP BY ALL
)
SELECT
    c.region_slicer, c.year_slicer,
    now.revenue, now.cost, now.profit, now.orders, now.returned_lines,
    sum(was.revenue) AS revenue_py,
    sum(was.profit) AS profit_py
FROM choices AS c
LEFT JOIN sold AS now
    ON now.region_slicer IS NOT DISTINCT FROM c.region_slicer AND now.year_slicer = c.year_slicer
LEFT JOIN sold AS was
    ON was.region_slicer IS NOT DISTINCT FROM c.region_slicer
    AND list_contains(c.prior_years, was.year_slicer)
GROUP BY ALL
