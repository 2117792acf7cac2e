-- uses: costed_items
WITH sold AS (
    SELECT
        product_id, product_name, category, sub_category, brand,
        CAST(sum(quantity) AS BIGINT) AS total_units_sold,
        CAST(round(sum(net), 2) AS DECIMAL(20, 2)) AS total_revenue,
        CAST(round(sum(gain), 2) AS DECIMAL(20, 2)) AS total_profit,
        CAST(sum(gain) * 1000000 AS HUGEINT) AS n,
        NULLIF(CAST(sum(net) * 10000 AS HUGEINT), 0) AS d
    FROM costed_items
    GROUP BY ALL
)
SELECT
    * EXCLUDE (n, d),
    CAST(sign(n) * sign(d) * ((abs(n) * 200 + abs(d)) // (2 * abs(d))) AS DECIMAL(20, 0)) * 0.01
        AS profit_margin_pct
FROM sold
