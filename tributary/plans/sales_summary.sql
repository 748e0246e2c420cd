-- Revenue, units and distinct orders by customer country and product category.
SELECT country, category, CAST(sum(sales) AS DECIMAL(38,0)) AS revenue,
       CAST(sum(quantity) AS DECIMAL(38,0)) AS units, count(DISTINCT order_number) AS orders
FROM sales_flat GROUP BY country, category
