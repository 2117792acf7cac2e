-- The distinct, valid fact rows with tidy labels, before anything is filled or capped.
-- uses: sales_fact, tidy_labels
SELECT * REPLACE (
    (SELECT tidy FROM tidy_labels WHERE raw = f.gender) AS gender,
    (SELECT tidy FROM tidy_labels WHERE raw = f.segment) AS segment,
    (SELECT tidy FROM tidy_labels WHERE raw = f.region) AS region,
    (SELECT tidy FROM tidy_labels WHERE raw = f.ship_mode) AS ship_mode,
    (SELECT tidy FROM tidy_labels WHERE raw = f.category) AS category,
    (SELECT tidy FROM tidy_labels WHERE raw = f.sub_category) AS sub_category
)
FROM (SELECT DISTINCT * FROM sales_fact) AS f
WHERE revenue >= 0 AND quantity > 0
