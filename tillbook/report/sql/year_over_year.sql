-- uses: calendar_days, calendar_sales
WITH periods AS (
    SELECT DISTINCT grain, CAST(date_trunc(grain, calendar_date) AS DATE) AS period_start
    FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year']) AS grain FROM calendar_days)
),
sold AS (
    SELECT
        grain,
        CAST(date_trunc(grain, order_date) AS DATE) AS period_start,
        sum(revenue) AS revenue,
        sum(profit) AS profit,
        count(DISTINCT order_id) AS orders
    FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year']) AS grain FROM calendar_sales)
    GROUP BY ALL
)
SELECT
    p.grain,
    p.period_start,
    now.revenue,
    was.revenue AS revenue_py,
    coalesce(100 * (coalesce(now.revenue, 0) - was.revenue) / nullif(was.revenue, 0), 0)
        AS yoy_revenue_growth_pct,
    now.profit,
    was.profit AS profit_py,
    coalesce(100 * (coalesce(now.profit, 0) - was.profit) / nullif(was.profit, 0), 0)
        AS yoy_profit_growth_pct,
    coalesce(now.orders, 0) AS orders,
    coalesce(was.orders, 0) AS orders_py,
    coalesce(100 * (coalesce(now.orders, 0) - was.orders) / was.orders, 0) AS yoy_orders_growth_pct
FROM periods AS p
LEFT JOIN sold AS now ON now.grain = p.grain AND now.period_start = p.period_start
LEFT JOIN sold AS was ON was.grain = p.grain AND was.period_start = p.period_start - INTERVAL 1 YEAR
