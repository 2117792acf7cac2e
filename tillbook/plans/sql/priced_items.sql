-- Order lines with their unrounded net unit price and net amount.
SELECT
    *,
    CAST(unit_price AS DECIMAL(20, 2)) * (1.00 - discount) AS exact_price,
    quantity * CAST(unit_price AS DECIMAL(20, 2)) * (1.00 - discount) AS net
FROM order_items
