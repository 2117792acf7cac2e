WITH customers AS (
    SELECT
        customer_id,
        coalesce(
            greatest(length(customer_name), length(city), length(state), length(country)) > 100
            OR length(email) > 150
            OR gender NOT IN ('Male', 'Female', 'Other')
            OR segment NOT IN ('Consumer', 'Corporate', 'Home Office'),
            false
        ) AS invalid,
        false AS orphaned
    FROM shop_customers
),
products AS (
    SELECT
        product_id,
        coalesce(
            length(product_id) > 20
            OR length(product_name) > 200
            OR greatest(length(category), length(sub_category), length(brand)) > 100,
            false
        ) AS invalid,
        false AS orphaned
    FROM shop_products
),
placed AS (
    SELECT
        order_id,
        coalesce(
            length(order_id) > 20
            OR length(region) > 50
            OR ship_mode NOT IN ('Standard Class', 'Second Class', 'First Class', 'Same Day'),
            false
        ) AS invalid,
        customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT customer_id FROM customers WHERE NOT invalid) AS orphaned
    FROM shop_orders
),
loaded_orders AS (SELECT order_id FROM placed WHERE NOT invalid AND NOT orphaned),
checked AS (
    SELECT 'shop_customers' AS table_name, invalid, orphaned FROM customers
    UNION ALL SELECT 'shop_products', invalid, orphaned FROM products
    UNION ALL SELECT 'shop_orders', invalid, orphaned FROM placed
    UNION ALL
    SELECT
        'order_items',
        coalesce(greatest(length(order_id), length(product_id)) > 20, false),
        order_id IS NOT NULL AND order_id NOT IN (FROM loaded_orders)
            OR product_id IS NOT NULL
            AND product_id NOT IN (SELECT product_id FROM products WHERE NOT invalid)
    FROM order_items
    UNION ALL
    SELECT
        'order_returns',
        coalesce(length(order_id) > 20 OR length(reason) > 200, false),
        order_id IS NOT NULL AND order_id NOT IN (FROM loaded_orders)
    FROM order_returns
)
SELECT
    table_name,
    count(invalid) AS rows_read,
    count(*) FILTER (NOT invalid AND NOT orphaned) AS rows_loaded,
    count(*) FILTER (invalid) AS rows_invalid,
    count(*) FILTER (orphaned AND NOT invalid) AS rows_orphaned
FROM unnest(['shop_customers', 'shop_products', 'shop_orders', 'order_items', 'order_returns'])
    AS names (table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
