-- Every product version with its validity range and category attributes.
SELECT p.prd_id AS product_id, p.product_key, p.prd_nm AS product_name, p.category_id,
       c.CAT AS category, c.SUBCAT AS sub_category, c.MAINTENANCE AS maintenance,
       p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS valid_from,
       p.prd_end_dt AS valid_to, p.prd_end_dt IS NULL AS is_current
FROM silver_products p
LEFT JOIN silver_categories c ON p.category_id = c.ID
