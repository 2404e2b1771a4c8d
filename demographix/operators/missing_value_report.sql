-- Non-missing counts and gaps per column of four raw tables.
SELECT 'user_basic_info' AS table_name, 'uid' AS column_name, 1 AS position, count(uid) AS non_null, count(uid) - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'gender' AS column_name, 2 AS position, count(gender) AS non_null, count(gender) - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'city' AS column_name, 3 AS position, count(*) FILTER (WHERE city IS NOT NULL AND city <> '') AS non_null, count(*) FILTER (WHERE city IS NOT NULL AND city <> '') - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'prodName' AS column_name, 4 AS position, count(*) FILTER (WHERE prodName IS NOT NULL AND prodName <> '') AS non_null, count(*) FILTER (WHERE prodName IS NOT NULL AND prodName <> '') - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'ramCapacity' AS column_name, 5 AS position, count(*) FILTER (WHERE ramCapacity IS NOT NULL AND NOT isnan(ramCapacity)) AS non_null, count(*) FILTER (WHERE ramCapacity IS NOT NULL AND NOT isnan(ramCapacity)) - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'ramLeftRation' AS column_name, 6 AS position, count(*) FILTER (WHERE ramLeftRation IS NOT NULL AND NOT isnan(ramLeftRation)) AS non_null, count(*) FILTER (WHERE ramLeftRation IS NOT NULL AND NOT isnan(ramLeftRation)) - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'romCapacity' AS column_name, 7 AS position, count(*) FILTER (WHERE romCapacity IS NOT NULL AND NOT isnan(romCapacity)) AS non_null, count(*) FILTER (WHERE romCapacity IS NOT NULL AND NOT isnan(romCapacity)) - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'romLeftRation' AS column_name, 8 AS position, count(*) FILTER (WHERE romLeftRation IS NOT NULL AND NOT isnan(romLeftRation)) AS non_null, count(*) FILTER (WHERE romLeftRation IS NOT NULL AND NOT isnan(romLeftRation)) - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'color' AS column_name, 9 AS position, count(*) FILTER (WHERE color IS NOT NULL AND color <> '') AS non_null, count(*) FILTER (WHERE color IS NOT NULL AND color <> '') - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'fontSize' AS column_name, 10 AS position, count(*) FILTER (WHERE fontSize IS NOT NULL AND NOT isnan(fontSize)) AS non_null, count(*) FILTER (WHERE fontSize IS NOT NULL AND NOT isnan(fontSize)) - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'ct' AS column_name, 11 AS position, count(*) FILTER (WHERE ct IS NOT NULL AND ct <> '') AS non_null, count(*) FILTER (WHERE ct IS NOT NULL AND ct <> '') - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'carrier' AS column_name, 12 AS position, count(*) FILTER (WHERE carrier IS NOT NULL AND carrier <> '') AS non_null, count(*) FILTER (WHERE carrier IS NOT NULL AND carrier <> '') - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_basic_info' AS table_name, 'os' AS column_name, 13 AS position, count(*) FILTER (WHERE os IS NOT NULL AND NOT isnan(os)) AS non_null, count(*) FILTER (WHERE os IS NOT NULL AND NOT isnan(os)) - count(uid) AS gap FROM user_basic_info
UNION ALL SELECT 'user_behavior_info' AS table_name, 'uid' AS column_name, 1 AS position, count(uid) AS non_null, count(uid) - count(uid) AS gap FROM user_behavior_info
UNION ALL SELECT 'user_behavior_info' AS table_name, 'bootTimes' AS column_name, 2 AS position, count(bootTimes) AS non_null, count(bootTimes) - count(uid) AS gap FROM user_behavior_info
UNION ALL SELECT 'user_behavior_info' AS table_name, 'AFuncTimes' AS column_name, 3 AS position, count(*) FILTER (WHERE AFuncTimes IS NOT NULL AND NOT isnan(AFuncTimes)) AS non_null, count(*) FILTER (WHERE AFuncTimes IS NOT NULL AND NOT isnan(AFuncTimes)) - count(uid) AS gap FROM user_behavior_info
UNION ALL SELECT 'user_behavior_info' AS table_name, 'BFuncTimes' AS column_name, 4 AS position, count(*) FILTER (WHERE BFuncTimes IS NOT NULL AND NOT isnan(BFuncTimes)) AS non_null, count(*) FILTER (WHERE BFuncTimes IS NOT NULL AND NOT isnan(BFuncTimes)) - count(uid) AS gap FROM user_behavior_info
UNION ALL SELECT 'user_behavior_info' AS table_name, 'CFuncTimes' AS column_name, 5 AS position, count(*) FILTER (WHERE CFuncTimes IS NOT NULL AND NOT isnan(CFuncTimes)) AS non_null, count(*) FILTER (WHERE CFuncTimes IS NOT NULL AND NOT isnan(CFuncTimes)) - count(uid) AS gap FROM user_behavior_info
UNION ALL SELECT 'user_behavior_info' AS table_name, 'DFuncTimes' AS column_name, 6 AS position, count(*) FILTER (WHERE DFuncTimes IS NOT NULL AND NOT isnan(DFuncTimes)) AS non_null, count(*) FILTER (WHERE DFuncTimes IS NOT NULL AND NOT isnan(DFuncTimes)) - count(uid) AS gap FROM user_behavior_info
UNION ALL SELECT 'user_behavior_info' AS table_name, 'EFuncTimes' AS column_name, 7 AS position, count(*) FILTER (WHERE EFuncTimes IS NOT NULL AND NOT isnan(EFuncTimes)) AS non_null, count(*) FILTER (WHERE EFuncTimes IS NOT NULL AND NOT isnan(EFuncTimes)) - count(uid) AS gap FROM user_behavior_info
UNION ALL SELECT 'user_behavior_info' AS table_name, 'FFuncTimes' AS column_name, 8 AS position, count(*) FILTER (WHERE FFuncTimes IS NOT NULL AND NOT isnan(FFuncTimes)) AS non_null, count(*) FILTER (WHERE FFuncTimes IS NOT NULL AND NOT isnan(FFuncTimes)) - count(uid) AS gap FROM user_behavior_info
UNION ALL SELECT 'user_behavior_info' AS table_name, 'FFuncSum' AS column_name, 9 AS position, count(*) FILTER (WHERE FFuncSum IS NOT NULL AND NOT isnan(FFuncSum)) AS non_null, count(*) FILTER (WHERE FFuncSum IS NOT NULL AND NOT isnan(FFuncSum)) - count(uid) AS gap FROM user_behavior_info
UNION ALL SELECT 'user_app_actived' AS table_name, 'uid' AS column_name, 1 AS position, count(uid) AS non_null, count(uid) - count(uid) AS gap FROM user_app_actived
UNION ALL SELECT 'user_app_actived' AS table_name, 'appId' AS column_name, 2 AS position, count(*) FILTER (WHERE appId IS NOT NULL AND appId <> '') AS non_null, count(*) FILTER (WHERE appId IS NOT NULL AND appId <> '') - count(uid) AS gap FROM user_app_actived
UNION ALL SELECT 'app_info' AS table_name, 'appId' AS column_name, 1 AS position, count(*) FILTER (WHERE appId IS NOT NULL AND appId <> '') AS non_null, count(*) FILTER (WHERE appId IS NOT NULL AND appId <> '') - count(*) FILTER (WHERE appId IS NOT NULL AND appId <> '') AS gap FROM app_info
UNION ALL SELECT 'app_info' AS table_name, 'category' AS column_name, 2 AS position, count(*) FILTER (WHERE category IS NOT NULL AND category <> '') AS non_null, count(*) FILTER (WHERE category IS NOT NULL AND category <> '') - count(*) FILTER (WHERE appId IS NOT NULL AND appId <> '') AS gap FROM app_info
