-- Five best-selling current products per category by revenue, ties included.
SELECT category, product_okey, product_key, revenue, rank FROM (
  SELECT category, product_okey, product_key, revenue,
         CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM product_performance WHERE revenue IS NOT NULL
) WHERE rank <= 5
