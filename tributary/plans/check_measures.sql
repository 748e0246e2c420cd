-- Clean order lines whose measures are missing, not positive or inconsistent.
SELECT * FROM silver_sales
WHERE NOT coalesce(sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0
                   AND sls_sales = sls_quantity * sls_price, false)
