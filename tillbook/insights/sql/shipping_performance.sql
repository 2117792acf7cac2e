-- uses: tidy_labels
SELECT
    ship_mode,
    region,
    count(*) AS orders,
    count(*) FILTER (days IS NULL) AS unknown_orders,
    count(*) FILTER (days < 0) AS backward_orders,
    avg(days) FILTER (days >= 0) AS mean_days,
    quantile_cont(days, 0.5) FILTER (days >= 0) AS median_days,
    quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_days,
    CAST(max(days) FILTER (days >= 0) AS INTEGER) AS max_days
FROM (
    SELECT
        (SELECT tidy FROM tidy_labels WHERE raw = o.ship_mode) AS ship_mode,
        (SELECT tidy FROM tidy_labels WHERE raw = o.region) AS region,
        ship_date - order_date AS days
    FROM shop_orders AS o
)
GROUP BY ALL
