-- Monthly shipping performance from the fact.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE shipping_date IS NOT NULL) AS shipped_lines,
       avg(CASE WHEN shipping_date IS NOT NULL THEN shipping_date - order_date END) AS avg_days_to_ship,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
       count(*) FILTER (WHERE shipping_date < order_date) AS early_dated_lines
FROM fact_sales GROUP BY 1
