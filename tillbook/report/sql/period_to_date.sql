-- uses: calendar_days, calendar_sales
WITH days AS (
    SELECT region, calendar_date, sum(revenue) AS revenue, sum(profit) AS profit
    FROM (
        SELECT region, order_date AS calendar_date, revenue, profit FROM calendar_sales
        UNION ALL
        SELECT region, unnest((SELECT list(calendar_date) FROM calendar_days)), NULL, NULL
        FROM (SELECT DISTINCT region FROM calendar_sales)
    )
    GROUP BY ALL
)
SELECT
    region, calendar_date, revenue,
    sum(revenue) OVER this_month AS revenue_mtd,
    sum(revenue) OVER this_quarter AS revenue_qtd,
    sum(revenue) OVER this_year AS revenue_ytd,
    sum(profit) OVER this_year AS profit_ytd
FROM days
WINDOW
    this_month AS (PARTITION BY region, date_trunc('month', calendar_date) ORDER BY calendar_date),
    this_quarter AS (
        PARTITION BY region, date_trunc('quarter', calendar_date) ORDER BY calendar_date
    ),
    this_year AS (PARTITION BY region, year(calendar_date) ORDER BY calendar_date)
