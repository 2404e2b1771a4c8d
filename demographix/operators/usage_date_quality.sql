-- Each distinct use_date text with its form, day, records and users.
WITH g AS (
  SELECT use_date, count(*) AS records, count(DISTINCT uid) AS users FROM user_app_usage GROUP BY use_date
), d AS (
  SELECT *, CASE WHEN regexp_full_match(use_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
                 THEN try_strptime(replace(use_date, '/', '-'), '%Y-%m-%d')::DATE END AS day
  FROM g
)
SELECT use_date,
       CASE WHEN use_date IS NULL OR use_date = '' THEN 'missing'
            WHEN day IS NOT NULL AND use_date LIKE '____-__-__' THEN 'iso'
            WHEN day IS NOT NULL AND use_date LIKE '____/__/__' THEN 'slash'
            ELSE 'other' END AS form,
       day, records, users
FROM d
