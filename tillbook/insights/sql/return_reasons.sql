-- uses: clean_sales_fact
SELECT
    nullif(lower(regexp_replace(reason, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '')
        AS reason,
    count(*) AS returned_orders,
    sum(revenue) AS returned_revenue,
    avg(return_date - order_date) AS avg_days_to_return
FROM (SELECT order_id, order_date, sum(revenue) AS revenue FROM clean_sales_fact GROUP BY ALL)
JOIN (
    SELECT DISTINCT ON (order_id) * FROM order_returns ORDER BY return_date NULLS LAST, return_id
) USING (order_id)
GROUP BY 1
