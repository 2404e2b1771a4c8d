-- Every usage record once per catalog category of its app, or once with null.
WITH pairs AS (
  SELECT DISTINCT appId, category FROM app_info
  WHERE appId IS NOT NULL AND category IS NOT NULL AND category <> ''
)
SELECT u.uid, u.appId, u.duration, u.times, u.use_date, p.category
FROM user_app_usage u LEFT JOIN pairs p ON u.appId = p.appId
