-- uses: buyer_totals_by_date
WITH base AS (
    SELECT
        as_of,
        customer_id,
        CAST(as_of - last_day AS INTEGER) AS recency_days,
        orders AS frequency,
        round(net, 2) AS monetary,
        CAST(CAST(monetary * 100 AS HUGEINT) AS DOUBLE) AS cents
    FROM buyer_totals_by_date
    WHERE month(as_of) IN (3, 6, 9, 12)
),
cut AS (
    SELECT
        *,
        quantile_cont(recency_days, [0.25, 0.5, 0.75]) OVER same_date AS r_edges,
        quantile_cont(cents, [0.25, 0.5, 0.75]) OVER same_date AS m_edges,
        row_number() OVER (same_date ORDER BY frequency, monetary DESC NULLS LAST, customer_id)
            AS place,
        count(*) OVER same_date AS n
    FROM base
    WINDOW same_date AS (PARTITION BY as_of)
),
scored AS (
    SELECT
        as_of, customer_id, recency_days, frequency, monetary,
        IF(recency_days IS NULL, NULL, 4 - len([e FOR e IN r_edges IF e < recency_days]))::INTEGER
            AS r_score,
        greatest(1, ceil(4 * (place - 1) / greatest(n - 1, 1)))::INTEGER AS f_score,
        IF(cents IS NULL, NULL, 1 + len([e FOR e IN m_edges IF e < cents]))::INTEGER AS m_score
    FROM cut
)
SELECT
    *,
    r_score + f_score + m_score AS rfm_score,
    CASE
        WHEN rfm_score IN (10, 11, 12) THEN 'Champions'
        WHEN rfm_score IN (8, 9) THEN 'Loyal Customers'
        WHEN rfm_score IN (6, 7) THEN 'Potential Loyalists'
        WHEN rfm_score IN (4, 5) THEN 'At Risk'
        WHEN rfm_score = 3 THEN 'Lost Customers'
    END AS rfm_segment
FROM scored
