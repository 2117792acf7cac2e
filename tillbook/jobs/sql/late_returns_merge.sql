-- uses: clean_sales_fact
SELECT order_id, order_date, count(*) AS n_lines, sum(revenue) AS revenue, n_returns
FROM clean_sales_fact
JOIN (
    SELECT order_id, count(*) AS n_returns
    FROM order_returns
    GROUP BY order_id
    HAVING count(*) FILTER (return_date <= DATE '2024-06-30') = 0
) USING (order_id)
GROUP BY ALL
