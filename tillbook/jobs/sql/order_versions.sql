WITH log AS (
    SELECT *, true AS present FROM shop_orders
    UNION ALL BY NAME
    SELECT DISTINCT *, change_type <> 'delete' AS present FROM order_updates
),
states AS (
    SELECT *, IF(present, to_json((customer_id, order_date, ship_date, ship_mode, region)), NULL)
        AS state
    FROM log
),
effective AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id
    )
)
SELECT
    order_id,
    CAST(count(state) OVER timeline AS INTEGER) AS version,
    customer_id, order_date, ship_date, ship_mode, region,
    changed_at AS valid_from,
    lead(changed_at) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM effective
WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
QUALIFY present
