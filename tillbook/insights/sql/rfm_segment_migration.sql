-- uses: rfm_quarterly_history
WITH moves AS (
    SELECT
        IF(was.as_of IS NULL, 'New', coalesce(was.rfm_segment, 'Unscored')) AS from_segment,
        coalesce(now.rfm_segment, 'Unscored') AS to_segment,
        coalesce(now.monetary, 0) - coalesce(was.monetary, 0) AS spent
    FROM (SELECT * FROM rfm_quarterly_history WHERE as_of = DATE '2024-12-31') AS now
    LEFT JOIN (SELECT * FROM rfm_quarterly_history WHERE as_of = DATE '2023-12-31') AS was
        USING (customer_id)
)
SELECT
    from_segment,
    to_segment,
    count(*) AS customers,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share_pct,
    sum(spent) AS monetary_change
FROM moves
GROUP BY from_segment, to_segment
