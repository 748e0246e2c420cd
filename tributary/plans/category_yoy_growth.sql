-- Yearly revenue per category with growth over the previous year.
WITH y AS (
  SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(coalesce(sum(sales), 0) AS DECIMAL(38,0)) AS revenue
  FROM sales_flat GROUP BY 1, 2
)
SELECT a.category, a.order_year, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE)) / CAST(b.revenue AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
