-- Standardized clean values outside their allowed labels (NULL included).
SELECT 'silver_customers' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value, count(*) AS rows
FROM silver_customers WHERE cst_marital_status IS NULL OR cst_marital_status NOT IN ('Single', 'Married', 'N/A') GROUP BY 3
UNION ALL
SELECT 'silver_customers', 'cst_gndr', cst_gndr, count(*)
FROM silver_customers WHERE cst_gndr IS NULL OR cst_gndr NOT IN ('Male', 'Female', 'N/A') GROUP BY 3
UNION ALL
SELECT 'silver_products', 'prd_line', prd_line, count(*)
FROM silver_products WHERE prd_line IS NULL OR prd_line NOT IN ('Road', 'Mountain', 'Other sales', 'Touring', 'N/A') GROUP BY 3
UNION ALL
SELECT 'silver_demographics', 'GEN', GEN, count(*)
FROM silver_demographics WHERE GEN IS NULL OR GEN NOT IN ('Male', 'Female', 'N/A') GROUP BY 3
UNION ALL
SELECT 'silver_locations', 'CNTRY', CNTRY, count(*)
FROM silver_locations WHERE CNTRY IS NULL OR CNTRY NOT IN ('United States', 'German', 'Australia', 'United Kingdom', 'Canada', 'France', 'N/A') GROUP BY 3
UNION ALL
SELECT 'silver_categories', 'MAINTENANCE', MAINTENANCE, count(*)
FROM silver_categories WHERE MAINTENANCE IS NULL OR MAINTENANCE NOT IN ('Yes', 'No') GROUP BY 3
