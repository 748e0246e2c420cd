-- Distinct customers by country, gender and age band as of today.
SELECT country, gender, age_band, count(DISTINCT customer_id) AS customers FROM (
  SELECT country, gender, customer_id,
         CASE WHEN birthdate IS NULL THEN 'unknown'
              WHEN date_sub('year', birthdate, current_date) < 25 THEN '<25'
              WHEN date_sub('year', birthdate, current_date) < 35 THEN '25-34'
              WHEN date_sub('year', birthdate, current_date) < 45 THEN '35-44'
              WHEN date_sub('year', birthdate, current_date) < 55 THEN '45-54'
              WHEN date_sub('year', birthdate, current_date) < 65 THEN '55-64'
              ELSE '65+' END AS age_band
  FROM dim_customers
) GROUP BY 1, 2, 3
