-- uses: buyer_totals
SELECT
    customer_id,
    CAST(DATE '2024-12-31' - last_day AS INTEGER) AS recency_days,
    orders AS frequency,
    CAST(gross AS DECIMAL(20, 2)) AS monetary
FROM buyer_totals
