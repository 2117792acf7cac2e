-- uses: profit_matrix
SELECT
    *,
    coalesce(100 * (coalesce(profit, 0) - profit_py) / nullif(profit_py, 0), 0)
        AS yoy_profit_growth_pct
FROM (
    SELECT
        category,
        unnest([2022, 2023, 2024]) AS year,
        unnest([profit_2022, profit_2023, profit_2024]) AS profit,
        unnest([NULL, profit_2022, profit_2023]) AS profit_py
    FROM profit_matrix
)
