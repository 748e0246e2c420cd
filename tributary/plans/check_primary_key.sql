-- NULL or repeated natural keys of the clean tables, named by their source table.
WITH k AS (
  SELECT 'crm_cust_info' AS table_name, CAST(cst_id AS VARCHAR) AS key_value FROM silver_customers
  UNION ALL SELECT 'crm_prd_info', CAST(prd_id AS VARCHAR) FROM silver_products
  UNION ALL SELECT 'erp_cust_az12', CID FROM silver_demographics
  UNION ALL SELECT 'erp_loc_a101', CID FROM silver_locations
  UNION ALL SELECT 'erp_px_g1v2', ID FROM silver_categories
)
SELECT table_name, key_value, CASE WHEN key_value IS NULL THEN 'null' ELSE 'repeated' END AS problem,
       count(*) AS occurrences
FROM k GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
