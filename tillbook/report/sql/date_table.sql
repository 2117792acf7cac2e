-- uses: calendar_days
SELECT
    calendar_date,
    CAST(year(calendar_date) AS INTEGER) AS year,
    CAST(month(calendar_date) AS INTEGER) AS month,
    strftime(calendar_date, '%b') AS month_name,
    'Q' || quarter(calendar_date) AS quarter,
    strftime(calendar_date, '%b %Y') AS month_year,
    (SELECT count(*) FROM shop_orders WHERE order_date = calendar_date) AS n_orders
FROM calendar_days
