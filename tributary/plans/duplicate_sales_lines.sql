-- Raw order lines that occur more than once, identical in all nine columns.
SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
