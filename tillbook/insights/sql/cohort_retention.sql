-- uses: clean_sales_fact
WITH dated AS (
    SELECT
        customer_id, order_date, revenue,
        CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE)
            AS cohort_month
    FROM clean_sales_fact
    WHERE order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL),
activity AS (
    SELECT
        cohort_month,
        CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
        count(DISTINCT customer_id) AS active_customers,
        sum(revenue) AS revenue
    FROM dated
    GROUP BY ALL
)
SELECT
    cohort_month, months_since, cohort_size, active_customers,
    100 * active_customers / cohort_size AS retention_pct,
    revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
        AS value_per_customer
FROM activity
JOIN sizes USING (cohort_month)
