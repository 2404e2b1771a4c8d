-- Non-empty pieces of every non-null installed-app list.
pieces AS (
  SELECT uid, appId FROM (
    SELECT uid, unnest(string_split(appId, '#')) AS appId
    FROM user_app_actived WHERE appId IS NOT NULL) p
  WHERE appId <> ''
)
