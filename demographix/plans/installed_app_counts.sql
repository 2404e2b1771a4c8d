-- Pieces of every installed-app list as written; 0 for a null list.
SELECT uid, CAST(CASE WHEN appId IS NULL THEN 0 ELSE len(string_split(appId, '#')) END AS BIGINT) AS app_cnt
FROM user_app_actived
