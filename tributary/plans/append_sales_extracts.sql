-- Accepted extract lines, one row per (extract_file, line_no).
SELECT DISTINCT ON (extract_file, line_no) extract_file, line_no, sls_ord_num, sls_prd_key, sls_cust_id,
       sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM sales_extract_parse
