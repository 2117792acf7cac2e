-- uses: rfm_base
SELECT
    customer_id,
    DATE '2024-12-31' - recency_days AS last_order_date,
    recency_days,
    frequency,
    monetary
FROM rfm_base
