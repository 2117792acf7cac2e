-- uses: item_intake_load
SELECT * FROM order_items
UNION ALL BY NAME
SELECT * EXCLUDE (intake_id, status) FROM item_intake_load WHERE status = 'loaded'
