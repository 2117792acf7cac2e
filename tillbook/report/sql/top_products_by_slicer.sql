-- uses: clean_sales_fact
SELECT
    order_year,
    category,
    CAST(row_number() OVER best_first AS INTEGER) AS rank,
    product_id,
    product_name,
    sum(revenue) AS revenue,
    sum(profit) AS profit
FROM clean_sales_fact
GROUP BY order_year, category, product_id, product_name
WINDOW best_first AS (PARTITION BY order_year, category ORDER BY sum(revenue) DESC, product_id)
QUALIFY rank <= 10
