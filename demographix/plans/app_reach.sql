-- Per used app: users, records, days, seconds and launches.
SELECT appId, count(DISTINCT uid) AS users, count(*) AS records,
       count(DISTINCT nullif(use_date, '')) AS days,
       sum(duration) AS duration_sum, CAST(sum(times) AS BIGINT) AS times_sum
FROM user_app_usage WHERE appId IS NOT NULL
GROUP BY appId
