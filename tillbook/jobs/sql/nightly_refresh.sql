-- uses: customers_after_intake AS shop_customers, orders_upsert AS shop_orders
-- uses: items_after_intake AS order_items, mart_refresh
SELECT 'mart' AS kind, mart AS name, n_rows, n_cols, revenue_sum FROM mart_refresh
UNION ALL SELECT 'table', 'shop_customers', count(*), NULL, NULL FROM shop_customers
UNION ALL SELECT 'table', 'shop_products', count(*), NULL, NULL FROM shop_products
UNION ALL SELECT 'table', 'shop_orders', count(*), NULL, NULL FROM shop_orders
UNION ALL SELECT 'table', 'order_items', count(*), NULL, NULL FROM order_items
UNION ALL SELECT 'table', 'order_returns', count(*), NULL, NULL FROM order_returns
