-- uses: clean_sales_fact
WITH sold AS (
    SELECT
        order_year, category, product_id,
        sum(quantity) AS q,
        sum(quantity * CAST(selling_price AS DECIMAL(20, 2))) AS g,
        sum(revenue) AS r
    FROM clean_sales_fact
    GROUP BY ALL
),
compared AS (
    SELECT
        coalesce(now.order_year, was.order_year + 1) AS year,
        coalesce(now.category, was.category) AS category,
        now.g AS g1, now.r AS r1, was.g AS g0, was.r AS r0,
        sign(was.g) * ((2 * now.q * CAST(abs(100 * was.g) AS HUGEINT) + was.q) // (2 * was.q)) * 0.01
            AS b
    FROM sold AS now
    FULL JOIN sold AS was ON was.product_id = now.product_id AND was.order_year + 1 = now.order_year
)
SELECT
    year, category,
    coalesce(sum(r0), 0) AS revenue_py,
    coalesce(sum(b - g0), 0) AS volume_effect,
    coalesce(sum(g1 - b), 0) AS price_effect,
    coalesce(sum((r1 - g1) - (r0 - g0)), 0) AS discount_effect,
    coalesce(sum(r1) FILTER (r0 IS NULL), 0) AS new_products_effect,
    coalesce(sum(-r0) FILTER (r1 IS NULL), 0) AS dropped_products_effect,
    coalesce(sum(r1), 0) AS revenue
FROM compared
WHERE year IN (2023, 2024)
GROUP BY year, category
