-- The distinct products of each order, each with the number of orders that hold it.
-- uses: clean_sales_fact
SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
FROM (SELECT DISTINCT order_id, product_id FROM clean_sales_fact)
