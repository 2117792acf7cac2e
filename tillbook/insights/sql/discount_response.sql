-- The line is fitted from exact whole-number sums, with the discount in percent as x.
-- uses: clean_sales_fact
WITH sums AS (
    SELECT
        category,
        count(*) AS n,
        avg(x) AS mean_x,
        avg(y) AS mean_y,
        nullif(n * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
        (n * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy,
        nullif(n * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy
    FROM (SELECT category, discount_pct::HUGEINT AS x, quantity::HUGEINT AS y FROM clean_sales_fact)
    WHERE x BETWEEN 0 AND 99
    GROUP BY category
)
SELECT
    category,
    n AS n_lines,
    mean_y - mean_x * xy / xx AS intercept,
    100 * xy / xx AS slope,
    xy * xy / (xx * yy) AS r_squared
FROM sums
