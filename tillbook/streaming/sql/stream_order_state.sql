SELECT
    order_id,
    last(
        IF(change_type = 'delete', 'deleted', IF(ship_date IS NULL, 'open', 'shipped'))
        ORDER BY changed_at, update_id
    ) AS status,
    last(update_id ORDER BY changed_at, update_id) AS last_update_id,
    count(DISTINCT update_id) AS n_changes,
    min(changed_at) AS first_changed_at,
    max(changed_at) AS last_changed_at
FROM order_updates
GROUP BY order_id
