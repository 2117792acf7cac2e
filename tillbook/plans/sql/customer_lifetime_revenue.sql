-- uses: customer_clv
SELECT customer_id, customer_name, total_orders, total_revenue AS clv_estimate
FROM customer_clv
