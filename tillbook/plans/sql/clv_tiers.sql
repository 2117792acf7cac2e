-- Quartiles are taken in cents, where quarters of a step are exact as floats.
-- uses: customer_clv
WITH filled AS (
    SELECT * REPLACE (
        coalesce(customer_lifespan_days, 0) AS customer_lifespan_days,
        coalesce(clv_estimate, 0) AS clv_estimate
    )
    FROM customer_clv
),
cut AS (
    SELECT *, quantile_cont(cents, [0.25, 0.5, 0.75]) OVER () AS edges
    FROM (SELECT *, CAST(CAST(clv_estimate * 100 AS HUGEINT) AS DOUBLE) AS cents FROM filled)
)
SELECT
    * EXCLUDE (cents, edges),
    ['Bronze', 'Silver', 'Gold', 'Platinum'][1 + len([e FOR e IN edges IF e < cents])] AS clv_tier
FROM cut
