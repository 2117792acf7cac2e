SELECT
    'shop_customers' AS table_name, 'customer_id' AS column_name, 'primary_key' AS rule,
    count(*) AS n
FROM shop_customers
WHERE customer_id IS NULL
    OR customer_id IN (SELECT customer_id FROM shop_customers GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'shop_customers', 'customer_name', 'not_null', count(*) FROM shop_customers
WHERE customer_name IS NULL
UNION ALL SELECT 'shop_customers', 'customer_name', 'max_length', count(*) FROM shop_customers
WHERE length(customer_name) > 100
UNION ALL SELECT 'shop_customers', 'email', 'max_length', count(*) FROM shop_customers
WHERE length(email) > 150
UNION ALL SELECT 'shop_customers', 'gender', 'allowed_values', count(*) FROM shop_customers
WHERE gender NOT IN ('Male', 'Female', 'Other')
UNION ALL SELECT 'shop_customers', 'city', 'max_length', count(*) FROM shop_customers
WHERE length(city) > 100
UNION ALL SELECT 'shop_customers', 'state', 'max_length', count(*) FROM shop_customers
WHERE length(state) > 100
UNION ALL SELECT 'shop_customers', 'country', 'max_length', count(*) FROM shop_customers
WHERE length(country) > 100
UNION ALL SELECT 'shop_customers', 'segment', 'allowed_values', count(*) FROM shop_customers
WHERE segment NOT IN ('Consumer', 'Corporate', 'Home Office')
UNION ALL SELECT 'shop_products', 'product_id', 'primary_key', count(*) FROM shop_products
WHERE product_id IS NULL
    OR product_id IN (SELECT product_id FROM shop_products GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'shop_products', 'product_id', 'max_length', count(*) FROM shop_products
WHERE length(product_id) > 20
UNION ALL SELECT 'shop_products', 'product_name', 'not_null', count(*) FROM shop_products
WHERE product_name IS NULL
UNION ALL SELECT 'shop_products', 'product_name', 'max_length', count(*) FROM shop_products
WHERE length(product_name) > 200
UNION ALL SELECT 'shop_products', 'category', 'max_length', count(*) FROM shop_products
WHERE length(category) > 100
UNION ALL SELECT 'shop_products', 'sub_category', 'max_length', count(*) FROM shop_products
WHERE length(sub_category) > 100
UNION ALL SELECT 'shop_products', 'brand', 'max_length', count(*) FROM shop_products
WHERE length(brand) > 100
UNION ALL SELECT 'shop_orders', 'order_id', 'primary_key', count(*) FROM shop_orders
WHERE order_id IS NULL
    OR order_id IN (SELECT order_id FROM shop_orders GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'shop_orders', 'order_id', 'max_length', count(*) FROM shop_orders
WHERE length(order_id) > 20
UNION ALL SELECT 'shop_orders', 'customer_id', 'foreign_key', count(*) FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
UNION ALL SELECT 'shop_orders', 'ship_mode', 'allowed_values', count(*) FROM shop_orders
WHERE ship_mode NOT IN ('Standard Class', 'Second Class', 'First Class', 'Same Day')
UNION ALL SELECT 'shop_orders', 'region', 'max_length', count(*) FROM shop_orders
WHERE length(region) > 50
UNION ALL SELECT 'order_items', 'item_id', 'primary_key', count(*) FROM order_items
WHERE item_id IS NULL
    OR item_id IN (SELECT item_id FROM order_items GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'order_items', 'order_id', 'max_length', count(*) FROM order_items
WHERE length(order_id) > 20
UNION ALL SELECT 'order_items', 'order_id', 'foreign_key', count(*) FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT 'order_items', 'product_id', 'max_length', count(*) FROM order_items
WHERE length(product_id) > 20
UNION ALL SELECT 'order_items', 'product_id', 'foreign_key', count(*) FROM order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products)
UNION ALL SELECT 'order_returns', 'return_id', 'primary_key', count(*) FROM order_returns
WHERE return_id IS NULL
    OR return_id IN (SELECT return_id FROM order_returns GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'order_returns', 'order_id', 'max_length', count(*) FROM order_returns
WHERE length(order_id) > 20
UNION ALL SELECT 'order_returns', 'order_id', 'foreign_key', count(*) FROM order_returns
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT 'order_returns', 'reason', 'max_length', count(*) FROM order_returns
WHERE length(reason) > 200
