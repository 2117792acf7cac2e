SELECT *, CAST(NULL AS BIGINT) AS last_update_id
FROM shop_orders ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_date, ship_date, ship_mode, region, update_id
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_type <> 'delete'
