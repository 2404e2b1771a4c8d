-- Side-table users in neither split, with their rows.
WITH known AS (SELECT uid FROM age_train UNION SELECT uid FROM age_test),
rows AS (
  SELECT 'user_basic_info' AS table_name, uid, count(*) AS rows FROM user_basic_info GROUP BY uid
  UNION ALL SELECT 'user_behavior_info', uid, count(*) FROM user_behavior_info GROUP BY uid
  UNION ALL SELECT 'user_app_actived', uid, count(*) FROM user_app_actived GROUP BY uid
  UNION ALL SELECT 'user_app_usage', uid, count(*) FROM user_app_usage GROUP BY uid
)
SELECT * FROM rows r WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.uid = r.uid)
