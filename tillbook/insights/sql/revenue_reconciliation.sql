-- uses: priced_items
WITH lines AS (
    SELECT
        net,
        CASE
            WHEN o.order_id IS NULL THEN 'no_order'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN item_id > min(item_id) OVER equal_lines THEN 'duplicate'
            WHEN round(net, 2) >= 0 AND quantity > 0 THEN 'kept'
            ELSE 'invalid'
        END AS outcome
    FROM priced_items AS i
    LEFT JOIN shop_orders AS o ON o.order_id = i.order_id
    LEFT JOIN shop_customers AS c ON c.customer_id = o.customer_id
    LEFT JOIN shop_products AS p ON p.product_id = i.product_id
    WINDOW equal_lines AS (PARTITION BY i.order_id, i.product_id, quantity, unit_price, discount)
)
SELECT
    outcome,
    count(lines.outcome) AS n_lines,
    coalesce(sum(net), 0) AS net_amount,
    coalesce(sum(round(net, 2)), 0) AS rounded_amount
FROM unnest(['no_order', 'no_customer', 'no_product', 'duplicate', 'invalid', 'kept'])
    AS outcomes (outcome)
LEFT JOIN lines USING (outcome)
GROUP BY outcome
