-- uses: selected_sales, selection_totals
WITH totals AS (
    SELECT *, coalesce(100 * profit / nullif(revenue, 0), 0) AS margin FROM selection_totals
)
SELECT
    region_slicer, year_slicer, 'cards' AS visual, 'total' AS label,
    unnest(['revenue', 'cost', 'profit', 'margin_pct', 'yoy_profit_growth_pct']) AS measure,
    unnest([
        revenue,
        cost,
        profit,
        margin,
        coalesce(100 * (coalesce(profit, 0) - profit_py) / nullif(profit_py, 0), 0)
    ]) AS value
FROM totals
UNION ALL
SELECT
    region_slicer, year_slicer, 'gauge', 'total',
    unnest(['target_pct', 'gap_pct', 'target_met']),
    unnest([30, margin - 30, IF(revenue > 0 AND 100 * profit >= 30 * revenue, 1, 0)])
FROM totals
UNION ALL
SELECT
    region_slicer, year_slicer, 'monthly', month_year,
    unnest(['revenue', 'margin_pct']),
    unnest([sum(revenue), coalesce(100 * sum(profit) / nullif(sum(revenue), 0), 0)])
FROM selected_sales
GROUP BY region_slicer, year_slicer, month_year
UNION ALL
SELECT
    region_slicer, year_slicer, 'waterfall', category,
    unnest(['revenue', 'cost', 'profit']),
    unnest([sum(revenue), -sum(total_cost), sum(profit)])
FROM selected_sales
GROUP BY region_slicer, year_slicer, category
