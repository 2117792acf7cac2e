-- The products on at least 0.2% of all lines.
SELECT product_id, count(*) AS approx_lines, CAST(sum(count(*)) OVER () AS BIGINT) AS total_lines
FROM order_items
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY approx_lines >= 0.002 * total_lines
