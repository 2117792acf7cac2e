-- uses: baskets
SELECT
    *,
    orders_both / orders_a AS confidence_a_to_b,
    orders_both / orders_b AS confidence_b_to_a,
    (SELECT count(DISTINCT order_id) FROM baskets) * orders_both / (orders_a * orders_b) AS lift
FROM (
    SELECT
        a.product_id AS product_a,
        b.product_id AS product_b,
        count(*) AS orders_both,
        a.orders AS orders_a,
        b.orders AS orders_b
    FROM baskets AS a
    JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
WHERE orders_both >= 3
