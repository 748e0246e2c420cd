-- Fact lines whose customer or product surrogate is missing.
SELECT *, CASE WHEN customer_key IS NULL AND product_okey IS NULL THEN 'both'
               WHEN customer_key IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM fact_sales WHERE customer_key IS NULL OR product_okey IS NULL
