-- uses: valid_sales, cleaning_statistics
SELECT
    * REPLACE (
        coalesce(shipping_days, (SELECT shipping_days_median FROM cleaning_statistics))
            AS shipping_days,
        CASE WHEN profit_margin_pct IS NOT NULL
            THEN least(profit_margin_pct, (SELECT margin_cap FROM cleaning_statistics))
        END AS profit_margin_pct
    ),
    CAST(100 * CAST(discount AS DECIMAL(10, 2)) AS DECIMAL(5, 1)) AS discount_pct,
    CASE
        WHEN age BETWEEN 1 AND 25 THEN '18-25'
        WHEN age BETWEEN 26 AND 35 THEN '26-35'
        WHEN age BETWEEN 36 AND 45 THEN '36-45'
        WHEN age BETWEEN 46 AND 60 THEN '46-60'
        WHEN age BETWEEN 61 AND 100 THEN '60+'
    END AS age_group,
    CAST(order_status = 'Returned' AS INTEGER) AS is_returned,
    strftime(order_date, '%Y-%m') AS month_year
FROM valid_sales
