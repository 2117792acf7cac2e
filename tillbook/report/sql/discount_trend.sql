-- The default request for a caller's own measures: discounts per category, tier and quarter.
-- uses: calendar_sales, clv_tiers
WITH sold AS (
    SELECT
        category,
        clv_tier,
        CAST(date_trunc('quarter', order_date) AS DATE) AS period_start,
        sum(revenue) AS revenue,
        sum(profit) AS profit,
        sum(quantity * CAST(selling_price AS DECIMAL(20, 2))) AS list_revenue,
        count(DISTINCT customer_id) AS buyers
    FROM calendar_sales
    JOIN clv_tiers USING (customer_id)
    GROUP BY ALL
),
quarters AS (
    SELECT
        category,
        clv_tier,
        unnest([CAST(DATE '2022-01-01' + to_months(3 * n) AS DATE) FOR n IN range(12)])
            AS period_start
    FROM (SELECT DISTINCT category, clv_tier FROM sold)
),
figures AS (
    SELECT
        q.*,
        revenue,
        list_revenue - revenue AS given,
        coalesce(100 * given / nullif(list_revenue, 0), 0) AS rate,
        coalesce(profit / buyers, 0) AS per_buyer
    FROM quarters AS q
    LEFT JOIN sold AS s
        ON (q.category, q.clv_tier, q.period_start)
            IS NOT DISTINCT FROM (s.category, s.clv_tier, s.period_start)
)
SELECT
    category, clv_tier, period_start,
    revenue AS total_revenue,
    given AS discount_given,
    sum(given) OVER (PARTITION BY category, clv_tier, year(period_start) ORDER BY period_start)
        AS discount_given_ytd,
    rate AS discount_rate_pct,
    lag(rate, 4) OVER timeline AS discount_rate_py_pct,
    per_buyer AS profit_per_buyer,
    coalesce(100 * (per_buyer / nullif(lag(per_buyer, 4) OVER timeline, 0) - 1), 0)
        AS yoy_profit_per_buyer_pct
FROM figures
WINDOW timeline AS (PARTITION BY category, clv_tier ORDER BY period_start)
