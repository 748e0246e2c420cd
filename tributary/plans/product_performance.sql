-- Per current product: revenue, units, buyers and dense revenue rank within its category.
SELECT product_okey, product_key, category, revenue, units, buyers,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS category_rank
FROM (
  SELECT product_okey, any_value(product_key) AS product_key, any_value(category) AS category,
         CAST(sum(sales) AS DECIMAL(38,0)) AS revenue, CAST(sum(quantity) AS DECIMAL(38,0)) AS units,
         count(DISTINCT customer_id) AS buyers
  FROM sales_flat WHERE product_okey IS NOT NULL GROUP BY product_okey
)
