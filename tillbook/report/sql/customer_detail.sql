-- uses: clv_tiers, rfm_segmentation
SELECT
    customer_id, c.customer_name, c.segment, city, total_orders, total_revenue, clv_tier,
    recency_days, frequency, monetary, rfm_segment
FROM clv_tiers AS c
JOIN rfm_segmentation USING (customer_id)
