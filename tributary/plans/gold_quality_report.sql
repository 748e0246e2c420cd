-- Failures per presentation-layer check.
SELECT check_name, failures, failures = 0 AS passed FROM (
  SELECT 'customer_keys' AS check_name, (SELECT count(*) FROM check_customer_keys) AS failures
  UNION ALL SELECT 'product_keys', (SELECT count(*) FROM check_product_keys)
  UNION ALL SELECT 'fact_integrity', (SELECT count(*) FROM check_fact_integrity)
)
