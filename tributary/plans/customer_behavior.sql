-- Per customer: distinct orders, revenue, distinct products, first and last order date.
SELECT customer_id, count(DISTINCT order_number) AS orders, CAST(sum(sales) AS DECIMAL(38,0)) AS revenue,
       count(DISTINCT product_key) AS products, min(order_date) AS first_order, max(order_date) AS last_order
FROM sales_flat WHERE customer_id IS NOT NULL GROUP BY customer_id
