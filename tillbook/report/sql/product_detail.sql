-- uses: selected_sales
SELECT
    year_slicer, product_id, product_name, category,
    CAST(sum(quantity) AS BIGINT) AS units,
    sum(revenue) AS revenue,
    sum(profit) AS profit,
    coalesce(100 * sum(profit) / nullif(sum(revenue), 0), 0) AS margin_pct
FROM selected_sales
WHERE region_slicer IS NULL
GROUP BY ALL
