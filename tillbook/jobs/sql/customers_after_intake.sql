-- uses: customer_intake_load
SELECT * FROM shop_customers UNION ALL BY NAME SELECT * FROM customer_intake_load
