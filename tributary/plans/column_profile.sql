-- Rows, NULLs, distinct values, minimum and maximum of every raw column.
SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS rows, count(*) - count(cst_id) AS nulls,
       count(DISTINCT cst_id) AS distinct_values, CAST(min(cst_id) AS VARCHAR) AS min_value, CAST(max(cst_id) AS VARCHAR) AS max_value FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS rows, count(*) - count(cst_key) AS nulls,
       count(DISTINCT cst_key) AS distinct_values, CAST(min(cst_key) AS VARCHAR) AS min_value, CAST(max(cst_key) AS VARCHAR) AS max_value FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS rows, count(*) - count(cst_firstname) AS nulls,
       count(DISTINCT cst_firstname) AS distinct_values, CAST(min(cst_firstname) AS VARCHAR) AS min_value, CAST(max(cst_firstname) AS VARCHAR) AS max_value FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS rows, count(*) - count(cst_lastname) AS nulls,
       count(DISTINCT cst_lastname) AS distinct_values, CAST(min(cst_lastname) AS VARCHAR) AS min_value, CAST(max(cst_lastname) AS VARCHAR) AS max_value FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS rows, count(*) - count(cst_marital_status) AS nulls,
       count(DISTINCT cst_marital_status) AS distinct_values, CAST(min(cst_marital_status) AS VARCHAR) AS min_value, CAST(max(cst_marital_status) AS VARCHAR) AS max_value FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS rows, count(*) - count(cst_gndr) AS nulls,
       count(DISTINCT cst_gndr) AS distinct_values, CAST(min(cst_gndr) AS VARCHAR) AS min_value, CAST(max(cst_gndr) AS VARCHAR) AS max_value FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS rows, count(*) - count(cst_create_date) AS nulls,
       count(DISTINCT cst_create_date) AS distinct_values, strftime(min(cst_create_date), '%Y-%m-%d') AS min_value, strftime(max(cst_create_date), '%Y-%m-%d') AS max_value FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS rows, count(*) - count(prd_id) AS nulls,
       count(DISTINCT prd_id) AS distinct_values, CAST(min(prd_id) AS VARCHAR) AS min_value, CAST(max(prd_id) AS VARCHAR) AS max_value FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS rows, count(*) - count(prd_key) AS nulls,
       count(DISTINCT prd_key) AS distinct_values, CAST(min(prd_key) AS VARCHAR) AS min_value, CAST(max(prd_key) AS VARCHAR) AS max_value FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS rows, count(*) - count(prd_nm) AS nulls,
       count(DISTINCT prd_nm) AS distinct_values, CAST(min(prd_nm) AS VARCHAR) AS min_value, CAST(max(prd_nm) AS VARCHAR) AS max_value FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS rows, count(*) - count(prd_cost) AS nulls,
       count(DISTINCT prd_cost) AS distinct_values, CAST(min(prd_cost) AS VARCHAR) AS min_value, CAST(max(prd_cost) AS VARCHAR) AS max_value FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS rows, count(*) - count(prd_line) AS nulls,
       count(DISTINCT prd_line) AS distinct_values, CAST(min(prd_line) AS VARCHAR) AS min_value, CAST(max(prd_line) AS VARCHAR) AS max_value FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS rows, count(*) - count(prd_start_dt) AS nulls,
       count(DISTINCT prd_start_dt) AS distinct_values, strftime(min(prd_start_dt), '%Y-%m-%d') AS min_value, strftime(max(prd_start_dt), '%Y-%m-%d') AS max_value FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS rows, count(*) - count(prd_end_dt) AS nulls,
       count(DISTINCT prd_end_dt) AS distinct_values, strftime(min(prd_end_dt), '%Y-%m-%d') AS min_value, strftime(max(prd_end_dt), '%Y-%m-%d') AS max_value FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS rows, count(*) - count(sls_ord_num) AS nulls,
       count(DISTINCT sls_ord_num) AS distinct_values, CAST(min(sls_ord_num) AS VARCHAR) AS min_value, CAST(max(sls_ord_num) AS VARCHAR) AS max_value FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS rows, count(*) - count(sls_prd_key) AS nulls,
       count(DISTINCT sls_prd_key) AS distinct_values, CAST(min(sls_prd_key) AS VARCHAR) AS min_value, CAST(max(sls_prd_key) AS VARCHAR) AS max_value FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS rows, count(*) - count(sls_cust_id) AS nulls,
       count(DISTINCT sls_cust_id) AS distinct_values, CAST(min(sls_cust_id) AS VARCHAR) AS min_value, CAST(max(sls_cust_id) AS VARCHAR) AS max_value FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS rows, count(*) - count(sls_order_dt) AS nulls,
       count(DISTINCT sls_order_dt) AS distinct_values, strftime(min(sls_order_dt), '%Y-%m-%d') AS min_value, strftime(max(sls_order_dt), '%Y-%m-%d') AS max_value FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS rows, count(*) - count(sls_ship_dt) AS nulls,
       count(DISTINCT sls_ship_dt) AS distinct_values, strftime(min(sls_ship_dt), '%Y-%m-%d') AS min_value, strftime(max(sls_ship_dt), '%Y-%m-%d') AS max_value FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS rows, count(*) - count(sls_due_dt) AS nulls,
       count(DISTINCT sls_due_dt) AS distinct_values, strftime(min(sls_due_dt), '%Y-%m-%d') AS min_value, strftime(max(sls_due_dt), '%Y-%m-%d') AS max_value FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS rows, count(*) - count(sls_sales) AS nulls,
       count(DISTINCT sls_sales) AS distinct_values, CAST(min(sls_sales) AS VARCHAR) AS min_value, CAST(max(sls_sales) AS VARCHAR) AS max_value FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS rows, count(*) - count(sls_quantity) AS nulls,
       count(DISTINCT sls_quantity) AS distinct_values, CAST(min(sls_quantity) AS VARCHAR) AS min_value, CAST(max(sls_quantity) AS VARCHAR) AS max_value FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS rows, count(*) - count(sls_price) AS nulls,
       count(DISTINCT sls_price) AS distinct_values, CAST(min(sls_price) AS VARCHAR) AS min_value, CAST(max(sls_price) AS VARCHAR) AS max_value FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'CID' AS column_name, count(*) AS rows, count(*) - count(CID) AS nulls,
       count(DISTINCT CID) AS distinct_values, CAST(min(CID) AS VARCHAR) AS min_value, CAST(max(CID) AS VARCHAR) AS max_value FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'BDATE' AS column_name, count(*) AS rows, count(*) - count(BDATE) AS nulls,
       count(DISTINCT BDATE) AS distinct_values, strftime(min(BDATE), '%Y-%m-%d') AS min_value, strftime(max(BDATE), '%Y-%m-%d') AS max_value FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'GEN' AS column_name, count(*) AS rows, count(*) - count(GEN) AS nulls,
       count(DISTINCT GEN) AS distinct_values, CAST(min(GEN) AS VARCHAR) AS min_value, CAST(max(GEN) AS VARCHAR) AS max_value FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'CID' AS column_name, count(*) AS rows, count(*) - count(CID) AS nulls,
       count(DISTINCT CID) AS distinct_values, CAST(min(CID) AS VARCHAR) AS min_value, CAST(max(CID) AS VARCHAR) AS max_value FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'CNTRY' AS column_name, count(*) AS rows, count(*) - count(CNTRY) AS nulls,
       count(DISTINCT CNTRY) AS distinct_values, CAST(min(CNTRY) AS VARCHAR) AS min_value, CAST(max(CNTRY) AS VARCHAR) AS max_value FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_g1v2' AS table_name, 'ID' AS column_name, count(*) AS rows, count(*) - count(ID) AS nulls,
       count(DISTINCT ID) AS distinct_values, CAST(min(ID) AS VARCHAR) AS min_value, CAST(max(ID) AS VARCHAR) AS max_value FROM erp_px_g1v2
UNION ALL
SELECT 'erp_px_g1v2' AS table_name, 'CAT' AS column_name, count(*) AS rows, count(*) - count(CAT) AS nulls,
       count(DISTINCT CAT) AS distinct_values, CAST(min(CAT) AS VARCHAR) AS min_value, CAST(max(CAT) AS VARCHAR) AS max_value FROM erp_px_g1v2
UNION ALL
SELECT 'erp_px_g1v2' AS table_name, 'SUBCAT' AS column_name, count(*) AS rows, count(*) - count(SUBCAT) AS nulls,
       count(DISTINCT SUBCAT) AS distinct_values, CAST(min(SUBCAT) AS VARCHAR) AS min_value, CAST(max(SUBCAT) AS VARCHAR) AS max_value FROM erp_px_g1v2
UNION ALL
SELECT 'erp_px_g1v2' AS table_name, 'MAINTENANCE' AS column_name, count(*) AS rows, count(*) - count(MAINTENANCE) AS nulls,
       count(DISTINCT MAINTENANCE) AS distinct_values, CAST(min(MAINTENANCE) AS VARCHAR) AS min_value, CAST(max(MAINTENANCE) AS VARCHAR) AS max_value FROM erp_px_g1v2
