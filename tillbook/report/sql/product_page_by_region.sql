-- uses: selected_sales
WITH products AS (
    SELECT
        region_slicer, year_slicer, product_id,
        sum(revenue) AS revenue,
        sum(profit) AS profit,
        row_number() OVER (
            PARTITION BY region_slicer, year_slicer ORDER BY sum(revenue) DESC, product_id
        ) AS place
    FROM selected_sales
    GROUP BY region_slicer, year_slicer, product_id
),
categories AS (
    SELECT
        region_slicer, year_slicer, category,
        sum(revenue) AS revenue,
        sum(profit) AS profit,
        sum(sum(revenue)) OVER (PARTITION BY region_slicer, year_slicer) AS whole
    FROM selected_sales
    GROUP BY region_slicer, year_slicer, category
)
SELECT
    region_slicer, year_slicer, 'category' AS visual, category AS label,
    unnest(['revenue', 'profit', 'margin_pct', 'share_pct']) AS measure,
    unnest([
        revenue,
        profit,
        coalesce(100 * profit / nullif(revenue, 0), 0),
        coalesce(100 * revenue / nullif(whole, 0), 0)
    ]) AS value
FROM categories
UNION ALL
SELECT
    region_slicer, year_slicer, 'top_products', product_id,
    unnest(['revenue', 'profit', 'rank']),
    unnest([revenue, profit, place])
FROM products
WHERE place <= 10
UNION ALL
SELECT region_slicer, year_slicer, 'sub_category', sub_category, 'units', sum(quantity)
FROM selected_sales
GROUP BY region_slicer, year_slicer, sub_category
