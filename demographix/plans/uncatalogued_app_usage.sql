-- Used apps that the catalog lacks, with their reach.
WITH @include(_catalog_pairs), unknown AS (
  SELECT appId, count(*) AS records, count(DISTINCT uid) AS users
  FROM user_app_usage u
  WHERE appId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_info a WHERE a.appId = u.appId)
  GROUP BY appId
)
SELECT k.appId, k.records, k.users,
       (SELECT count(DISTINCT p.uid) FROM pieces p WHERE p.appId = k.appId) AS installed_users
FROM unknown k
