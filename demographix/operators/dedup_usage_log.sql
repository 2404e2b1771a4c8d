-- The usage log without exact repeats.
SELECT DISTINCT uid, appId, duration, times, use_date FROM user_app_usage
