-- The imported fact, in which an id that came back as null still counts and sorts first.
-- uses: snapshot_import
SELECT * REPLACE (coalesce(order_id, '') AS order_id, coalesce(product_id, '') AS product_id)
FROM snapshot_import
