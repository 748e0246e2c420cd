-- Share of each first-purchase month's customers active k months later.
WITH cm AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM sales_flat WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), firsts AS (
  SELECT customer_id, min(order_month) AS cohort_month FROM cm GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month
)
SELECT f.cohort_month,
       CAST((year(cm.order_month) - year(f.cohort_month)) * 12 + month(cm.order_month) - month(f.cohort_month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size,
       CAST(count(*) AS DOUBLE) / any_value(s.cohort_size) AS retention
FROM cm JOIN firsts f USING (customer_id) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
