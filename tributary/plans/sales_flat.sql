-- One wide row per fact line with customer and product attributes.
SELECT f.order_number, f.order_date, f.shipping_date, f.due_date, f.sales, f.quantity, f.price,
       f.customer_key, c.customer_id, c.country, c.gender, c.birthdate,
       f.product_okey, p.product_key, p.product_number AS product_name, p.category, p.sub_category,
       p.product_line
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_product p ON f.product_okey = p.product_okey
