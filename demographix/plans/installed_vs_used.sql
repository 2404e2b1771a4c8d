-- Installed and used app sets per user, compared.
WITH @include(_catalog_pairs), inst AS (SELECT DISTINCT uid, appId FROM pieces),
used AS (SELECT DISTINCT uid, appId FROM user_app_usage WHERE appId IS NOT NULL),
users AS (SELECT uid FROM user_app_actived UNION SELECT uid FROM user_app_usage),
c AS (
  SELECT u.uid,
         (SELECT count(*) FROM inst i WHERE i.uid = u.uid) AS installed,
         (SELECT count(*) FROM used x WHERE x.uid = u.uid) AS used,
         (SELECT count(*) FROM inst i JOIN used x ON i.uid = x.uid AND i.appId = x.appId
          WHERE i.uid = u.uid) AS "both"
  FROM users u
)
SELECT uid, installed, used, "both", used - "both" AS used_not_installed,
       installed - "both" AS installed_not_used
FROM c
