-- The median shipping time and the margin cap. The cap has four places at most.
-- uses: valid_sales
SELECT
    quantile_cont(CAST(shipping_days AS DOUBLE), 0.5) AS shipping_days_median,
    round(quantile_cont(CAST(profit_margin_pct AS DOUBLE), 0.99), 4) AS margin_cap
FROM valid_sales
