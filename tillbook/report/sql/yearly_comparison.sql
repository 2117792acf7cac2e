-- uses: year_over_year
SELECT CAST(year(period_start) AS INTEGER) AS year, revenue, revenue_py, profit, profit_py
FROM year_over_year
WHERE grain = 'year'
