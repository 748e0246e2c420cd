-- Product keys with several current rows, and repeated product surrogates.
SELECT 'product_key' AS key_column, upper(rtrim(product_key, ' ')) AS key_value, count(*) AS duplicate_count
FROM dim_product WHERE product_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'product_okey', CAST(product_okey AS VARCHAR), count(*) FROM dim_product
WHERE product_okey IS NOT NULL GROUP BY 2 HAVING count(*) > 1
