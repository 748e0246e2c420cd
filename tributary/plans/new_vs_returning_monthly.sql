-- Per month: first-time versus returning customers and their revenue.
WITH cm AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(sales) AS revenue
  FROM sales_flat WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS first_month FROM cm
)
SELECT order_month,
       count(*) FILTER (WHERE order_month = first_month) AS new_customers,
       count(*) FILTER (WHERE order_month != first_month) AS returning_customers,
       CAST(coalesce(sum(revenue) FILTER (WHERE order_month = first_month), 0) AS DECIMAL(38,0)) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE order_month != first_month), 0) AS DECIMAL(38,0)) AS returning_revenue
FROM f GROUP BY order_month
