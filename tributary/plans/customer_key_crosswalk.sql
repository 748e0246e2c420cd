-- Matching ERP demographic and location rows per clean customer.
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
       (SELECT count(*) FROM silver_demographics d WHERE upper(rtrim(d.CID, ' ')) = upper(rtrim(c.cst_key, ' '))) AS demographic_rows,
       (SELECT count(*) FROM silver_locations l WHERE upper(rtrim(l.CID, ' ')) = upper(rtrim(c.cst_key, ' '))) AS location_rows
FROM silver_customers c
