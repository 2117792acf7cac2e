-- uses: clv_tiers, rfm_segmentation
SELECT
    'clv_tier' AS label_kind,
    label,
    (SELECT count(*) FROM clv_tiers WHERE clv_tier = label) AS customers
FROM unnest(['Bronze', 'Silver', 'Gold', 'Platinum']) AS tiers (label)
UNION ALL
SELECT 'rfm_segment', label, (SELECT count(*) FROM rfm_segmentation WHERE rfm_segment = label)
FROM unnest(['Champions', 'Loyal Customers', 'Potential Loyalists', 'At Risk', 'Lost Customers'])
    AS segments (label)
