-- Monthly count and value of fact lines missing a dimension row.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, missing, count(*) AS lines,
       CAST(sum(sales) AS DECIMAL(38,0)) AS sales_total
FROM check_fact_integrity GROUP BY 1, 2
