-- Per extract file: deliveries, data lines, accepted and rejected lines, first arrival.
WITH s AS (
  SELECT extract_file, line_no, line, arrived_at, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM sales_extract_lines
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
SELECT extract_file, count(*) FILTER (WHERE line_no = 1) AS deliveries,
       count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND reason IS NULL) AS accepted,
       count(*) FILTER (WHERE line_no > 1 AND reason IS NOT NULL) AS rejected,
       min(arrived_at) AS first_arrival
FROM v GROUP BY extract_file
