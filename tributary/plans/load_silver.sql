-- Rows written to each clean table.
SELECT 'silver_customers' AS table_name, (SELECT count(*) FROM silver_customers) AS rows_written
UNION ALL SELECT 'silver_products', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'silver_sales', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'silver_demographics', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'silver_locations', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'silver_categories', (SELECT count(*) FROM silver_categories)
