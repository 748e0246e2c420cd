-- Product keys with several versions starting on the same day.
SELECT prd_key, prd_start_dt, count(*) AS versions, list_sort(list(prd_id)) AS version_ids
FROM crm_prd_info WHERE prd_start_dt IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
