-- The clean fact rows dated within the report's calendar.
-- uses: clean_sales_fact
SELECT * FROM clean_sales_fact WHERE order_year BETWEEN 2022 AND 2024
