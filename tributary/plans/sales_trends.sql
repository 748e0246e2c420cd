-- Monthly revenue, running total and change from the previous month with sales.
SELECT order_month, revenue, lines,
       CAST(sum(revenue) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS running_total,
       CAST(revenue - lag(revenue) OVER (ORDER BY order_month) AS DECIMAL(38,0)) AS change
FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(coalesce(sum(sales), 0) AS DECIMAL(38,0)) AS revenue, count(*) AS lines
  FROM fact_sales GROUP BY 1
)
