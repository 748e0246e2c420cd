-- Text values with leading or trailing spaces, per raw text column.
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS violations, min(cst_key) AS example
FROM crm_cust_info WHERE cst_key IS NOT NULL AND (cst_key LIKE ' %' OR cst_key LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS violations, min(cst_firstname) AS example
FROM crm_cust_info WHERE cst_firstname IS NOT NULL AND (cst_firstname LIKE ' %' OR cst_firstname LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS violations, min(cst_lastname) AS example
FROM crm_cust_info WHERE cst_lastname IS NOT NULL AND (cst_lastname LIKE ' %' OR cst_lastname LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS violations, min(cst_marital_status) AS example
FROM crm_cust_info WHERE cst_marital_status IS NOT NULL AND (cst_marital_status LIKE ' %' OR cst_marital_status LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS violations, min(cst_gndr) AS example
FROM crm_cust_info WHERE cst_gndr IS NOT NULL AND (cst_gndr LIKE ' %' OR cst_gndr LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS violations, min(prd_key) AS example
FROM crm_prd_info WHERE prd_key IS NOT NULL AND (prd_key LIKE ' %' OR prd_key LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS violations, min(prd_nm) AS example
FROM crm_prd_info WHERE prd_nm IS NOT NULL AND (prd_nm LIKE ' %' OR prd_nm LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS violations, min(prd_line) AS example
FROM crm_prd_info WHERE prd_line IS NOT NULL AND (prd_line LIKE ' %' OR prd_line LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS violations, min(sls_ord_num) AS example
FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND (sls_ord_num LIKE ' %' OR sls_ord_num LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS violations, min(sls_prd_key) AS example
FROM crm_sales_details WHERE sls_prd_key IS NOT NULL AND (sls_prd_key LIKE ' %' OR sls_prd_key LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'CID' AS column_name, count(*) AS violations, min(CID) AS example
FROM erp_cust_az12 WHERE CID IS NOT NULL AND (CID LIKE ' %' OR CID LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'GEN' AS column_name, count(*) AS violations, min(GEN) AS example
FROM erp_cust_az12 WHERE GEN IS NOT NULL AND (GEN LIKE ' %' OR GEN LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'CID' AS column_name, count(*) AS violations, min(CID) AS example
FROM erp_loc_a101 WHERE CID IS NOT NULL AND (CID LIKE ' %' OR CID LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'CNTRY' AS column_name, count(*) AS violations, min(CNTRY) AS example
FROM erp_loc_a101 WHERE CNTRY IS NOT NULL AND (CNTRY LIKE ' %' OR CNTRY LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'erp_px_g1v2' AS table_name, 'ID' AS column_name, count(*) AS violations, min(ID) AS example
FROM erp_px_g1v2 WHERE ID IS NOT NULL AND (ID LIKE ' %' OR ID LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'erp_px_g1v2' AS table_name, 'CAT' AS column_name, count(*) AS violations, min(CAT) AS example
FROM erp_px_g1v2 WHERE CAT IS NOT NULL AND (CAT LIKE ' %' OR CAT LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'erp_px_g1v2' AS table_name, 'SUBCAT' AS column_name, count(*) AS violations, min(SUBCAT) AS example
FROM erp_px_g1v2 WHERE SUBCAT IS NOT NULL AND (SUBCAT LIKE ' %' OR SUBCAT LIKE '% ') HAVING count(*) > 0
UNION ALL
SELECT 'erp_px_g1v2' AS table_name, 'MAINTENANCE' AS column_name, count(*) AS violations, min(MAINTENANCE) AS example
FROM erp_px_g1v2 WHERE MAINTENANCE IS NOT NULL AND (MAINTENANCE LIKE ' %' OR MAINTENANCE LIKE '% ') HAVING count(*) > 0
