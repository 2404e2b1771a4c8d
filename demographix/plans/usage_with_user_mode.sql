-- Every usage record with its user's most frequent category code.
WITH pairs AS (
  SELECT DISTINCT appId, category FROM app_info
  WHERE appId IS NOT NULL AND category IS NOT NULL AND category <> ''
), codes AS (
  SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT category FROM pairs) c
), coded AS (SELECT p.appId, c.code FROM pairs p JOIN codes c ON p.category = c.category),
modes AS (
  SELECT uid, code AS most_time_category FROM (
    SELECT u.uid, k.code, row_number() OVER (PARTITION BY u.uid ORDER BY count(*) DESC, k.code) AS rn
    FROM user_app_usage u JOIN coded k ON u.appId = k.appId GROUP BY u.uid, k.code) m
  WHERE rn = 1
)
SELECT u.uid, u.appId, u.duration, u.times, u.use_date, m.most_time_category
FROM user_app_usage u LEFT JOIN modes m ON u.uid = m.uid
