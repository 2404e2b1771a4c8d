-- Thirteen usage features per user, written plainly for checking the Spark job.
WITH pairs AS (
  SELECT DISTINCT appId, category FROM app_info
  WHERE appId IS NOT NULL AND category IS NOT NULL AND category <> ''
), codes AS (
  SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT category FROM pairs) c
), coded AS (
  SELECT p.appId, c.code FROM pairs p JOIN codes c ON p.category = c.category
), u AS (
  SELECT * FROM user_app_usage WHERE uid IS NOT NULL
), stats AS (
  SELECT uid,
         count(appId) AS usage_cnt,
         count(DISTINCT appId) AS usage_appid_cnt,
         count(DISTINCT nullif(use_date, '')) AS usage_date_cnt,
         avg(duration) AS duration_mean,
         max(duration) AS duration_max,
         stddev_samp(duration) AS duration_std,
         avg(times) AS times_mean,
         max(times) AS times_max,
         stddev_samp(times) AS times_std
  FROM u GROUP BY uid
), j AS (
  SELECT u.uid, u.appId, u.duration, u.times, u.use_date, coded.code
  FROM u LEFT JOIN coded ON u.appId = coded.appId
), cnt AS (
  SELECT uid, count(DISTINCT code) AS category_cnt FROM j GROUP BY uid
), modes AS (
  SELECT uid, code AS most_time_category FROM (
    SELECT uid, code,
           row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, code) AS rn
    FROM j WHERE code IS NOT NULL GROUP BY uid, code) m
  WHERE rn = 1
), peak AS (
  SELECT uid, times AS peak_times, code AS most_duration_category FROM (
    SELECT uid, times, code,
           row_number() OVER (PARTITION BY uid ORDER BY duration DESC,
             use_date ASC NULLS LAST, appId ASC NULLS LAST,
             times ASC NULLS LAST, code ASC NULLS LAST) AS rn
    FROM j WHERE duration IS NOT NULL) p
  WHERE rn = 1
)
SELECT s.uid, s.usage_cnt, s.usage_appid_cnt, s.usage_date_cnt,
       s.duration_mean, s.duration_max, s.duration_std,
       s.times_mean, s.times_max, s.times_std,
       cnt.category_cnt, modes.most_time_category,
       peak.peak_times, peak.most_duration_category
FROM stats s
JOIN cnt ON s.uid = cnt.uid
LEFT JOIN modes ON s.uid = modes.uid
LEFT JOIN peak ON s.uid = peak.uid
