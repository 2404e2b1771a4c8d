-- Users, records and seconds per app category and calendar day.
WITH @include(_catalog_pairs), dated AS (
  SELECT uid, appId, duration,
         CASE WHEN regexp_full_match(use_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN try_strptime(replace(use_date, '/', '-'), '%Y-%m-%d')::DATE END AS day
  FROM user_app_usage
)
SELECT p.category, d.day, count(DISTINCT d.uid) AS users, count(*) AS records, sum(d.duration) AS duration_sum
FROM dated d JOIN pairs p ON d.appId = p.appId
WHERE d.day IS NOT NULL
GROUP BY p.category, d.day
