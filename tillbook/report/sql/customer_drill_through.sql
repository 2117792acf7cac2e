-- uses: clean_sales_fact, customer_detail
SELECT * EXCLUDE (recency_days, frequency, monetary)
FROM customer_detail
JOIN (
    SELECT customer_id, sum(revenue) AS selected_revenue
    FROM clean_sales_fact
    WHERE order_year = 2024 AND region = 'Highlands' AND segment = 'Corporate'
    GROUP BY customer_id
) USING (customer_id)
