-- uses: product_performance
WITH ranked AS (
    SELECT
        product_id,
        total_revenue,
        row_number() OVER best_first AS rank,
        sum(total_revenue) OVER best_first AS cumulative_revenue,
        sum(total_revenue) OVER () AS whole
    FROM product_performance
    WHERE total_revenue > 0
    WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
)
SELECT
    * EXCLUDE (whole),
    100 * cumulative_revenue / whole AS cumulative_share_pct,
    CASE
        WHEN cumulative_revenue - total_revenue < 0.80 * whole THEN 'A'
        WHEN cumulative_revenue - total_revenue < 0.95 * whole THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
