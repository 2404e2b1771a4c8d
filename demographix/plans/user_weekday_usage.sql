-- Records and seconds per user on weekdays and on weekends.
WITH d AS (
  SELECT uid, duration,
         CASE WHEN regexp_full_match(use_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN try_strptime(replace(use_date, '/', '-'), '%Y-%m-%d')::DATE END AS day
  FROM user_app_usage
)
SELECT uid,
       count(*) FILTER (WHERE isodow(day) < 6) AS weekday_records,
       sum(duration) FILTER (WHERE isodow(day) < 6) AS weekday_seconds,
       count(*) FILTER (WHERE isodow(day) >= 6) AS weekend_records,
       sum(duration) FILTER (WHERE isodow(day) >= 6) AS weekend_seconds
FROM d WHERE day IS NOT NULL GROUP BY uid
