-- Fact lines and sales per order year and month.
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS lines, CAST(sum(sales) AS DECIMAL(38,0)) AS sales_total
FROM fact_sales GROUP BY 1, 2
