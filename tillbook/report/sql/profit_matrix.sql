-- uses: calendar_sales
SELECT
    category,
    sum(profit) FILTER (order_year = 2022) AS profit_2022,
    sum(profit) FILTER (order_year = 2023) AS profit_2023,
    sum(profit) FILTER (order_year = 2024) AS profit_2024,
    sum(profit) AS profit_total
FROM calendar_sales
GROUP BY category
