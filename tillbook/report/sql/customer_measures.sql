-- uses: clv_tiers, rfm_segmentation
SELECT
    IF(grouping(c.segment) = 1, 'total', 'segment') AS level,
    c.segment,
    count(*) AS customers,
    avg(clv_estimate) AS avg_clv,
    max(clv_estimate) AS top_customer_clv,
    count(*) FILTER (clv_tier = 'Platinum') AS clv_platinum_count,
    count(*) FILTER (rfm_segment = 'Champions') AS champions_count,
    count(*) FILTER (rfm_segment = 'Loyal Customers') AS loyal_customers_count,
    count(*) FILTER (rfm_segment = 'At Risk') AS at_risk_count
FROM clv_tiers AS c
JOIN rfm_segmentation USING (customer_id)
GROUP BY ROLLUP (c.segment)
