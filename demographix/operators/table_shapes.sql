-- Row and column counts of the seven input tables.
SELECT 'age_train' AS table_name, count(*) AS row_count, 2 AS column_count FROM age_train
UNION ALL SELECT 'age_test', count(*), 1 FROM age_test
UNION ALL SELECT 'user_basic_info', count(*), 13 FROM user_basic_info
UNION ALL SELECT 'user_behavior_info', count(*), 9 FROM user_behavior_info
UNION ALL SELECT 'user_app_actived', count(*), 2 FROM user_app_actived
UNION ALL SELECT 'user_app_usage', count(*), 5 FROM user_app_usage
UNION ALL SELECT 'app_info', count(*), 2 FROM app_info
