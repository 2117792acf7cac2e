-- Order lines whose product exists, with their unrounded gain.
-- uses: priced_items
SELECT
    i.*,
    p.* EXCLUDE (product_id, selling_price),
    i.net - i.quantity * CAST(p.cost_price AS DECIMAL(20, 2)) AS gain
FROM priced_items AS i
JOIN shop_products AS p USING (product_id)
