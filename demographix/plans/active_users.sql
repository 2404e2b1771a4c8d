-- Per user: first and last real calendar day of use, and records.
WITH d AS (
  SELECT uid,
         CASE WHEN regexp_full_match(use_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}')
                   AND substr(use_date, 5, 1) = substr(use_date, 8, 1)
              THEN try_strptime(replace(use_date, '/', '-'), '%Y-%m-%d')::DATE END AS day
  FROM user_app_usage
)
SELECT uid, min(day) AS first_date, max(day) AS last_date, count(*) AS records
FROM d GROUP BY uid
