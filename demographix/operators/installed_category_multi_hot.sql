-- Each user's sorted category codes over the pruned catalog.
WITH @include(_pieces), universe AS (SELECT DISTINCT appId FROM pieces),
cat AS (
  SELECT DISTINCT appId, CASE WHEN category IS NULL OR category = '' THEN ' ' ELSE category END AS category
  FROM app_info WHERE appId IS NOT NULL
), pruned AS (
  SELECT DISTINCT u.appId, coalesce(c.category, ' ') AS category
  FROM universe u LEFT JOIN cat c ON u.appId = c.appId
), codes AS (
  SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS code
  FROM (SELECT DISTINCT category FROM pruned) x
), app_codes AS (
  SELECT p.appId, c.code FROM pruned p JOIN codes c ON p.category = c.category
), users AS (SELECT DISTINCT uid FROM user_app_actived)
SELECT u.uid,
       coalesce((SELECT list_sort(list_distinct(list(a.code))) FROM pieces x JOIN app_codes a ON x.appId = a.appId
                 WHERE x.uid = u.uid), []::INTEGER[]) AS categories
FROM users u
