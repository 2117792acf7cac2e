-- uses: sales_fact
SELECT
    order_id, order_date, ship_mode, region, customer_name, segment, city,
    product_name, category, brand, quantity, revenue, profit
FROM sales_fact
