-- Repeated usage records and their copies.
SELECT uid, appId, duration, times, use_date, count(*) AS copies
FROM user_app_usage GROUP BY ALL HAVING count(*) > 1
