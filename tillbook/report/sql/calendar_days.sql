-- The days of the report's calendar.
SELECT DATE '2022-01-01' + CAST(n AS INTEGER) AS calendar_date
FROM range(DATE '2025-01-01' - DATE '2022-01-01') AS days (n)
