-- Every hand-typed label beside its stripped, title-cased form.
WITH typed AS (
    SELECT unnest([gender, segment]) AS raw FROM shop_customers
    UNION SELECT unnest([category, sub_category]) FROM shop_products
    UNION SELECT unnest([region, ship_mode]) FROM shop_orders
),
runs AS (
    SELECT
        raw,
        regexp_extract_all(
            regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
            '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'
        ) AS pieces
    FROM typed
    WHERE raw IS NOT NULL
)
SELECT
    raw,
    coalesce(array_to_string([upper(piece[1]) || lower(piece[2:]) FOR piece IN pieces], ''), '')
        AS tidy
FROM runs
