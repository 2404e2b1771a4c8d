-- Per use_date text: users, records, apps, seconds and launches.
SELECT use_date, count(DISTINCT uid) AS users, count(*) AS records,
       count(DISTINCT appId) AS apps, sum(duration) AS duration_sum, CAST(sum(times) AS BIGINT) AS times_sum
FROM user_app_usage WHERE use_date IS NOT NULL AND use_date <> ''
GROUP BY use_date
