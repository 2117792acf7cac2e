-- uses: clean_sales_fact
SELECT * REPLACE (
    nullif(order_id, '') AS order_id,
    nullif(ship_mode, '') AS ship_mode,
    nullif(region, '') AS region,
    nullif(customer_name, '') AS customer_name,
    nullif(gender, '') AS gender,
    nullif(city, '') AS city,
    nullif(state, '') AS state,
    nullif(segment, '') AS segment,
    nullif(product_id, '') AS product_id,
    nullif(product_name, '') AS product_name,
    nullif(category, '') AS category,
    nullif(sub_category, '') AS sub_category,
    nullif(brand, '') AS brand
)
FROM clean_sales_fact
