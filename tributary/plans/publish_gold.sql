-- Row counts of the published presentation objects.
SELECT 'gold.dim_customers' AS object_name, (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL SELECT 'gold.dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'gold.fact_sales', (SELECT count(*) FROM fact_sales)
