-- uses: sales_fact, valid_sales, cleaning_statistics, clean_sales_fact
WITH sizes AS (
    SELECT
        (SELECT count(*) FROM sales_fact) AS raw_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_fact)) AS distinct_rows,
        (SELECT count(*) FROM valid_sales) AS valid_rows,
        *
    FROM cleaning_statistics
),
nulls_per_column AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clean_sales_fact) ON COLUMNS(*)
)
SELECT
    raw_rows AS rows_before,
    raw_rows - distinct_rows AS duplicates_dropped,
    distinct_rows - valid_rows AS invalid_dropped,
    valid_rows AS rows_after,
    shipping_days_median,
    (
        SELECT count(*) FROM valid_sales
        WHERE shipping_days IS NULL AND shipping_days_median IS NOT NULL
    ) AS shipping_days_filled,
    margin_cap,
    (SELECT count(*) FROM valid_sales WHERE profit_margin_pct > margin_cap) AS margins_capped,
    (SELECT CAST(sum(value) AS BIGINT) FROM nulls_per_column) AS null_cells
FROM sizes
