-- Valid usage records: an appId and a real calendar date.
SELECT uid, appId, CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration, times, day AS use_date
FROM (
  SELECT *, CASE WHEN regexp_full_match(use_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
                 THEN try_strptime(replace(use_date, '/', '-'), '%Y-%m-%d')::DATE END AS day
  FROM user_app_usage) u
WHERE appId IS NOT NULL AND appId <> '' AND day IS NOT NULL
