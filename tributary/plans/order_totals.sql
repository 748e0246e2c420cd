-- Clean order lines rolled up to one row per order number.
SELECT sls_ord_num AS order_number, count(*) AS lines, count(DISTINCT sls_cust_id) AS customers,
       min(sls_order_dt) AS order_date, CAST(sum(sls_sales) AS DECIMAL(38,0)) AS total_sales,
       CAST(sum(sls_quantity) AS DECIMAL(38,0)) AS total_quantity
FROM silver_sales GROUP BY sls_ord_num
