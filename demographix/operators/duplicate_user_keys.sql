-- Users with several rows in a per-user table: rows and distinct rows.
SELECT 'age_train' AS table_name, uid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM age_train GROUP BY ALL) g GROUP BY uid HAVING sum(n) >= 2
UNION ALL
SELECT 'age_test' AS table_name, uid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM age_test GROUP BY ALL) g GROUP BY uid HAVING sum(n) >= 2
UNION ALL
SELECT 'user_basic_info' AS table_name, uid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM user_basic_info GROUP BY ALL) g GROUP BY uid HAVING sum(n) >= 2
UNION ALL
SELECT 'user_behavior_info' AS table_name, uid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM user_behavior_info GROUP BY ALL) g GROUP BY uid HAVING sum(n) >= 2
UNION ALL
SELECT 'user_app_actived' AS table_name, uid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM user_app_actived GROUP BY ALL) g GROUP BY uid HAVING sum(n) >= 2
