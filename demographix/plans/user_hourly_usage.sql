-- Per user and hour of day: launches that start in it and their seconds.
SELECT uid, CAST(hour(start_time) AS INT) AS hour, count(*) AS records,
       sum(CASE WHEN NOT isnan(duration) THEN duration END) AS duration_sum
FROM user_app_launch GROUP BY ALL
