-- uses: buyer_totals_by_date
WITH valued AS (
    SELECT
        as_of, customer_id, orders,
        round(net, 2) AS revenue,
        CAST(net * 10000 AS HUGEINT) AS n,
        coalesce(sign(n) * ((abs(n) + 50 * orders) // (100 * orders)), 0) AS cents
    FROM buyer_totals_by_date
),
tiered AS (
    SELECT
        *,
        CAST(cents AS DECIMAL(20, 0)) * 0.01 AS clv,
        ['Bronze', 'Silver', 'Gold', 'Platinum'][1 + len([e FOR e IN edges IF e < cents])] AS tier
    FROM (
        SELECT *, quantile_cont(cents::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY as_of) AS edges
        FROM valued
    )
)
SELECT
    customer_id,
    CASE
        WHEN was.orders IS NULL THEN 'added'
        WHEN (was.orders, was.revenue, was.clv) IS DISTINCT FROM (now.orders, now.revenue, now.clv)
            THEN 'changed'
        WHEN was.tier <> now.tier THEN 'tier_only'
    END AS change,
    was.orders AS old_total_orders, now.orders AS new_total_orders,
    was.revenue AS old_total_revenue, now.revenue AS new_total_revenue,
    was.clv AS old_clv_estimate, now.clv AS new_clv_estimate,
    was.tier AS old_clv_tier, now.tier AS new_clv_tier
FROM (SELECT * FROM tiered WHERE as_of = DATE '2024-12-31') AS now
LEFT JOIN (SELECT * FROM tiered WHERE as_of = DATE '2024-11-30') AS was USING (customer_id)
WHERE change IS NOT NULL
