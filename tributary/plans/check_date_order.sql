-- Four counts of clean rows whose dates are out of order.
SELECT 'silver_products' AS table_name, 'product_end_before_start' AS check_name,
       count(*) FILTER (WHERE prd_end_dt < prd_start_dt) AS violations FROM silver_products
UNION ALL SELECT 'silver_sales', 'ship_before_order', count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) FROM silver_sales
UNION ALL SELECT 'silver_sales', 'due_before_order', count(*) FILTER (WHERE sls_due_dt < sls_order_dt) FROM silver_sales
UNION ALL SELECT 'silver_sales', 'due_before_ship', count(*) FILTER (WHERE sls_due_dt < sls_ship_dt) FROM silver_sales
