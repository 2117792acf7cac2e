-- Each level adds a later product of the same order to the frequent sets of the level before.
-- uses: baskets
WITH needed AS (SELECT greatest(5, 0.0005 * count(DISTINCT order_id)) FROM baskets),
twos AS (
    SELECT a.order_id, [a.product_id, b.product_id] AS products
    FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= (FROM needed)
),
threes AS (
    SELECT a.order_id, a.products || [b.product_id] AS products
    FROM twos AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.products[2] < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.products, b.product_id) >= (FROM needed)
),
fours AS (
    SELECT a.order_id, a.products || [b.product_id] AS products
    FROM threes AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.products[3] < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.products, b.product_id) >= (FROM needed)
)
SELECT
    array_to_string(products, ',') AS product_ids,
    CAST(len(products) AS INTEGER) AS set_size,
    count(*) AS orders,
    count(*) / (SELECT count(DISTINCT order_id) FROM baskets) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY products
