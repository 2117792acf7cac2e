-- uses: clean_sales_fact
SELECT
    category,
    discount_pct,
    count(*) AS n_lines,
    CAST(sum(quantity) AS BIGINT) AS units,
    sum(quantity * CAST(selling_price AS DECIMAL(20, 2))) AS gross_revenue,
    sum(revenue) AS revenue,
    gross_revenue - sum(revenue) AS discount_given,
    sum(profit) AS profit,
    count(*) FILTER (profit < 0) AS loss_lines,
    coalesce(100 * sum(profit) / nullif(sum(revenue), 0), 0) AS margin_pct
FROM clean_sales_fact
GROUP BY category, discount_pct
