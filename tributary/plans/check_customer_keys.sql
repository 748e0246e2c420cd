-- Repeated customer surrogates and repeated customer ids in the customer dimension.
SELECT 'customer_key' AS key_column, customer_key AS key_value, count(*) AS duplicate_count
FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'customer_id', customer_id, count(*) FROM dim_customers
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
