-- Category ids of current products that have no lookup row.
SELECT category_id, count(*) AS current_products FROM silver_products p
WHERE prd_end_dt IS NULL AND NOT EXISTS (SELECT 1 FROM silver_categories c WHERE c.ID = p.category_id)
GROUP BY category_id
