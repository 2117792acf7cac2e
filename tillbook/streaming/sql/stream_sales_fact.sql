-- uses: clean_sales_fact
SELECT
    order_id, product_id, quantity, selling_price, discount, order_date, month_year, region,
    customer_id, segment, category, revenue, total_cost, profit, is_returned
FROM clean_sales_fact
