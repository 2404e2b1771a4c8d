-- Each user's longest record, ties to the smallest use_date, appId, times.
SELECT uid, appId, use_date, duration, times FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY duration DESC,
           use_date ASC NULLS LAST, appId ASC NULLS LAST, times ASC NULLS LAST) AS rn
  FROM user_app_usage WHERE duration IS NOT NULL) r
WHERE rn = 1
