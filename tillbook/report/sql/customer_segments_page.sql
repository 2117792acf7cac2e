-- uses: clean_sales_fact, clv_tiers, rfm_segmentation
WITH chosen AS (
    SELECT customer_id, customer_name, clv_estimate, unnest([clv_tier, 'All']) AS tier_slicer
    FROM clv_tiers
),
sales AS (
    SELECT tier_slicer, f.* FROM clean_sales_fact AS f JOIN chosen USING (customer_id)
)
SELECT
    tier_slicer, 'cards' AS visual, 'total' AS label, CAST(NULL AS BIGINT) AS customer_id,
    unnest(['avg_clv', 'top_clv']) AS measure,
    unnest([avg(clv_estimate), max(clv_estimate)]) AS value
FROM unnest(['Bronze', 'Silver', 'Gold', 'Platinum', 'All']) AS choices (tier_slicer)
LEFT JOIN chosen USING (tier_slicer)
GROUP BY tier_slicer
UNION ALL
SELECT tier_slicer, 'rfm_segment', rfm_segment, NULL, 'customers', count(*)
FROM chosen JOIN rfm_segmentation USING (customer_id)
GROUP BY tier_slicer, rfm_segment
UNION ALL
SELECT tier_slicer, 'top_customers', customer_name, customer_id, 'clv_estimate', clv_estimate
FROM chosen
QUALIFY row_number() OVER (PARTITION BY tier_slicer ORDER BY clv_estimate DESC, customer_id) <= 10
UNION ALL
SELECT tier_slicer, 'age_group', age_group, NULL, 'revenue', sum(revenue)
FROM sales GROUP BY tier_slicer, age_group
UNION ALL
SELECT tier_slicer, 'segment', segment, NULL, 'revenue', sum(revenue)
FROM sales GROUP BY tier_slicer, segment
UNION ALL
SELECT tier_slicer, 'gender', gender, NULL, 'customers', count(DISTINCT customer_id)
FROM sales GROUP BY tier_slicer, gender
