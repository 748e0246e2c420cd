-- The hundred customers with the highest revenue, ties included.
SELECT customer_id, revenue, orders, rank FROM (
  SELECT customer_id, revenue, orders, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM customer_behavior WHERE revenue IS NOT NULL
) WHERE rank <= 100
