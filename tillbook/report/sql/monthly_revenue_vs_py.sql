-- uses: calendar_sales
WITH months AS (
    SELECT region, segment, CAST(date_trunc('month', order_date) AS DATE) AS month_start, revenue
    FROM calendar_sales
    UNION ALL
    SELECT *, unnest([CAST(DATE '2022-01-01' + to_months(n) AS DATE) FOR n IN range(36)]), NULL
    FROM (SELECT DISTINCT region, segment FROM calendar_sales)
),
compared AS (
    SELECT
        region, segment, month_start,
        sum(revenue) AS revenue,
        lag(sum(revenue), 12) OVER (PARTITION BY region, segment ORDER BY month_start) AS revenue_py
    FROM months
    GROUP BY region, segment, month_start
)
SELECT
    *,
    coalesce(100 * (coalesce(revenue, 0) - revenue_py) / nullif(revenue_py, 0), 0)
        AS yoy_revenue_growth_pct
FROM compared
