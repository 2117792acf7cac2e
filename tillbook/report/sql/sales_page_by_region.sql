-- uses: selected_sales, selection_totals
WITH months AS (
    SELECT
        region_slicer,
        year_slicer,
        unnest([DATE '2022-01-01' + to_months(n) FOR n IN range(36)]) AS month_start
    FROM selection_totals
),
monthly AS (
    SELECT region_slicer, month_year, sum(revenue) AS revenue
    FROM selected_sales
    WHERE year_slicer <> 'All'
    GROUP BY ALL
),
splits AS (
    SELECT
        region_slicer, year_slicer, visual, label,
        sum(revenue) AS revenue,
        sum(sum(revenue)) OVER (PARTITION BY region_slicer, year_slicer, visual) AS whole
    FROM (
        SELECT
            *,
            unnest(['region', 'segment', 'ship_mode', 'category']) AS visual,
            unnest([region, segment, ship_mode, category]) AS label
        FROM selected_sales
    )
    GROUP BY region_slicer, year_slicer, visual, label
)
SELECT
    region_slicer, year_slicer, 'cards' AS visual, 'total' AS label,
    unnest([
        'revenue', 'profit', 'orders', 'avg_order_value', 'return_rate_pct',
        'yoy_revenue_growth_pct'
    ]) AS measure,
    unnest([
        revenue,
        profit,
        coalesce(orders, 0),
        coalesce(revenue / orders, 0),
        coalesce(100 * returned_lines / orders, 0),
        coalesce(100 * (coalesce(revenue, 0) - revenue_py) / nullif(revenue_py, 0), 0)
    ]) AS value
FROM selection_totals
UNION ALL
SELECT
    m.region_slicer, year_slicer, 'monthly', strftime(month_start, '%Y-%m'),
    unnest(['revenue', 'revenue_py']),
    unnest([now.revenue, was.revenue])
FROM months AS m
LEFT JOIN monthly AS now
    ON now.region_slicer IS NOT DISTINCT FROM m.region_slicer
    AND now.month_year = strftime(month_start, '%Y-%m')
LEFT JOIN monthly AS was
    ON was.region_slicer IS NOT DISTINCT FROM m.region_slicer
    AND was.month_year = strftime(month_start - INTERVAL 1 YEAR, '%Y-%m')
WHERE year_slicer IN ('All', strftime(month_start, '%Y'))
UNION ALL
SELECT
    region_slicer, year_slicer, visual, label,
    unnest(['revenue', 'share_pct']),
    unnest([revenue, coalesce(100 * revenue / nullif(whole, 0), 0)])
FROM splits
