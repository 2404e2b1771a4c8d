-- Each launch with its user's latest usage record from an earlier day.
WITH dated AS (
  SELECT uid, appId, CASE WHEN NOT isnan(duration) THEN duration END AS duration, times,
         CASE WHEN regexp_full_match(use_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN try_strptime(replace(use_date, '/', '-'), '%Y-%m-%d')::DATE END AS day
  FROM user_app_usage
), best AS (
  SELECT * FROM dated WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uid, day ORDER BY duration DESC NULLS LAST, appId NULLS LAST, times NULLS LAST) = 1
), asked AS (
  SELECT l.uid, l.day, max(b.day) AS last_day
  FROM (SELECT DISTINCT uid, start_time::DATE AS day FROM user_app_launch) l
  JOIN best b ON b.uid = l.uid AND b.day < l.day GROUP BY l.uid, l.day
)
SELECT l.uid, l.appId, l.start_time, l.duration, b.day AS last_day, b.appId AS last_appId,
       b.duration AS last_duration, b.times AS last_times
FROM user_app_launch l
LEFT JOIN asked a ON a.uid = l.uid AND a.day = l.start_time::DATE
LEFT JOIN best b ON b.uid = a.uid AND b.day = a.last_day
