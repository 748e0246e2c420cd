-- Raw customer rows with the first text column wider than 50 characters.
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE WHEN length(rtrim(cst_key, ' ')) > 50 THEN 'too_long:cst_key'
                 WHEN length(rtrim(cst_firstname, ' ')) > 50 THEN 'too_long:cst_firstname'
                 WHEN length(rtrim(cst_lastname, ' ')) > 50 THEN 'too_long:cst_lastname'
                 WHEN length(rtrim(cst_marital_status, ' ')) > 50 THEN 'too_long:cst_marital_status'
                 WHEN length(rtrim(cst_gndr, ' ')) > 50 THEN 'too_long:cst_gndr' END AS reason
  FROM crm_cust_info
)
