WITH forms AS (
    SELECT DISTINCT intake_id, nullif(COLUMNS(* EXCLUDE intake_id), '') FROM customer_intake
)
SELECT
    (SELECT coalesce(max(customer_id), 0) FROM shop_customers)
        + row_number() OVER (ORDER BY intake_id) AS customer_id,
    customer_name, email, gender,
    TRY_CAST(age AS INTEGER) AS age,
    city, state,
    coalesce(country, 'India') AS country,
    segment,
    TRY_CAST(join_date AS DATE) AS join_date
FROM forms AS f
WHERE customer_name IS NOT NULL
    AND greatest(length(customer_name), length(city), length(state), length(f.country)) <= 100
    AND (email IS NULL OR length(email) <= 150)
    AND (gender IS NULL OR gender IN ('Male', 'Female', 'Other'))
    AND (segment IS NULL OR segment IN ('Consumer', 'Corporate', 'Home Office'))
    AND (f.age IS NULL OR f.age SIMILAR TO '-?[0-9]+' AND TRY_CAST(f.age AS INTEGER) IS NOT NULL)
    AND (
        f.join_date IS NULL
        OR length(f.join_date) = 10 AND CAST(TRY_CAST(f.join_date AS DATE) AS VARCHAR) = f.join_date
    )
