-- Row counts of the stored clean tables and presentation objects.
SELECT 'silver' AS layer, table_name AS object_name, rows_written AS row_count FROM (
  SELECT 'silver_customers' AS table_name, (SELECT count(*) FROM silver_customers) AS rows_written
  UNION ALL SELECT 'silver_products', (SELECT count(*) FROM silver_products)
  UNION ALL SELECT 'silver_sales', (SELECT count(*) FROM silver_sales)
  UNION ALL SELECT 'silver_demographics', (SELECT count(*) FROM silver_demographics)
  UNION ALL SELECT 'silver_locations', (SELECT count(*) FROM silver_locations)
  UNION ALL SELECT 'silver_categories', (SELECT count(*) FROM silver_categories)
)
UNION ALL SELECT 'gold', 'dim_customers', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'gold', 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM fact_sales)
