-- Failures per clean-layer check.
SELECT check_name, failures, failures = 0 AS passed FROM (
SELECT 'primary_key' AS check_name, CAST(coalesce((SELECT sum(occurrences) FROM check_primary_key), 0) AS BIGINT) AS failures
UNION ALL SELECT 'whitespace', CAST(coalesce((SELECT sum(violations) FROM check_whitespace), 0) AS BIGINT)
UNION ALL SELECT 'domain', CAST(coalesce((SELECT sum(rows) FROM check_domain), 0) AS BIGINT)
UNION ALL SELECT 'date_order', CAST(coalesce((SELECT sum(violations) FROM check_date_order), 0) AS BIGINT)
UNION ALL SELECT 'measures', CAST((SELECT count(*) FROM check_measures) AS BIGINT)
)
