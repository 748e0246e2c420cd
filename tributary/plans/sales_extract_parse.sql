-- Extract lines that fit the declared sales schema, typed.
WITH s AS (
  SELECT extract_file, line_no, arrived_at, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM sales_extract_lines WHERE line_no > 1
), v AS (
  SELECT *,
    CASE WHEN len(f) != 9 THEN 'field_count'
         WHEN length(rtrim(f[1], ' ')) > 50 OR length(rtrim(f[2], ' ')) > 50 THEN 'too_long'
         WHEN (f[3] != '' AND NOT regexp_full_match(f[3], '-?[0-9]+')) OR (f[7] != '' AND NOT regexp_full_match(f[7], '-?[0-9]+'))
           OR (f[8] != '' AND NOT regexp_full_match(f[8], '-?[0-9]+')) OR (f[9] != '' AND NOT regexp_full_match(f[9], '-?[0-9]+')) THEN 'bad_number'
         WHEN (f[4] != '' AND coalesce(CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[4], '%Y-%m-%d')
                                            WHEN regexp_full_match(f[4], '[0-9]{8}') THEN try_strptime(f[4], '%Y%m%d') END, NULL) IS NULL)
           OR (f[5] != '' AND coalesce(CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[5], '%Y-%m-%d')
                                            WHEN regexp_full_match(f[5], '[0-9]{8}') THEN try_strptime(f[5], '%Y%m%d') END, NULL) IS NULL)
           OR (f[6] != '' AND coalesce(CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[6], '%Y-%m-%d')
                                            WHEN regexp_full_match(f[6], '[0-9]{8}') THEN try_strptime(f[6], '%Y%m%d') END, NULL) IS NULL) THEN 'bad_date'
    END AS reason
  FROM s
)
SELECT extract_file, line_no, arrived_at,
       nullif(f[1], '') AS sls_ord_num, nullif(f[2], '') AS sls_prd_key,
       TRY_CAST(nullif(f[3], '') AS BIGINT) AS sls_cust_id,
       CAST(CASE WHEN length(f[4]) = 8 THEN try_strptime(f[4], '%Y%m%d') ELSE try_strptime(nullif(f[4], ''), '%Y-%m-%d') END AS DATE) AS sls_order_dt,
       CAST(CASE WHEN length(f[5]) = 8 THEN try_strptime(f[5], '%Y%m%d') ELSE try_strptime(nullif(f[5], ''), '%Y-%m-%d') END AS DATE) AS sls_ship_dt,
       CAST(CASE WHEN length(f[6]) = 8 THEN try_strptime(f[6], '%Y%m%d') ELSE try_strptime(nullif(f[6], ''), '%Y-%m-%d') END AS DATE) AS sls_due_dt,
       TRY_CAST(nullif(f[7], '') AS DECIMAL(18,0)) AS sls_sales,
       TRY_CAST(nullif(f[8], '') AS DECIMAL(18,0)) AS sls_quantity,
       TRY_CAST(nullif(f[9], '') AS DECIMAL(18,0)) AS sls_price
FROM v WHERE reason IS NULL
