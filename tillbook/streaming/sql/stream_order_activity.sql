SELECT
    to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS window_start,
    change_type,
    count(DISTINCT update_id) FILTER (NOT late) AS n_changes,
    count(DISTINCT order_id) FILTER (NOT late) AS n_orders,
    count(DISTINCT update_id) FILTER (late) AS n_late
FROM (SELECT *, received_at > changed_at + INTERVAL 24 HOURS AS late FROM order_updates)
GROUP BY ALL
