-- Each clean order line with the product version valid on its order date.
SELECT s.sls_ord_num AS order_number, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt AS order_date,
       s.sls_sales AS sales, p.prd_id AS product_id, p.category_id,
       p.prd_start_dt AS version_start, p.prd_end_dt AS version_end
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
