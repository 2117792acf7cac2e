WITH fields AS (
    SELECT
        intake_id,
        len(pieces) AS n_fields,
        nullif(pieces[1], '') AS order_id,
        nullif(pieces[2], '') AS product_id,
        nullif(pieces[3], '') AS quantity_text,
        nullif(pieces[4], '') AS price_text,
        coalesce(nullif(pieces[5], ''), '0') AS discount_text,
        IF(quantity_text SIMILAR TO '-?\d+', TRY_CAST(quantity_text AS INTEGER), NULL) AS quantity,
        IF(price_text SIMILAR TO '-?\d+(\.\d\d?)?', TRY_CAST(price_text AS DECIMAL(10, 2)), NULL)
            AS unit_price,
        IF(
            discount_text SIMILAR TO '-?\d+(\.\d\d?)?',
            TRY_CAST(discount_text AS DECIMAL(4, 2)),
            NULL
        ) AS discount
    FROM (SELECT DISTINCT intake_id, string_split(line, ',') AS pieces FROM item_intake)
),
checked AS (
    SELECT
        *,
        CASE
            WHEN n_fields IS NULL OR n_fields NOT IN (4, 5) THEN 'malformed'
            WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'bad_value'
            WHEN price_text IS NOT NULL AND unit_price IS NULL OR discount IS NULL THEN 'bad_value'
            WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
                THEN 'unknown_order'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products)
                THEN 'unknown_product'
            ELSE 'loaded'
        END AS status
    FROM fields
)
SELECT
    intake_id,
    status,
    (SELECT coalesce(max(item_id), 0) FROM order_items) + row_number() OVER (ORDER BY intake_id)
        AS item_id,
    order_id, product_id, quantity, unit_price, discount
FROM checked
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT intake_id, status FROM checked WHERE status <> 'loaded'
