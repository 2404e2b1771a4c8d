-- Side-table coverage of the training and test users.
WITH tr AS (SELECT DISTINCT uid FROM age_train), te AS (SELECT DISTINCT uid FROM age_test),
b AS (SELECT DISTINCT uid FROM user_basic_info), h AS (SELECT DISTINCT uid FROM user_behavior_info),
a AS (SELECT DISTINCT uid FROM user_app_actived), u AS (SELECT DISTINCT uid FROM user_app_usage)
SELECT 'train' AS split, count(*) AS users,
       count(*) FILTER (WHERE uid IN (SELECT uid FROM b)) AS with_basic,
       count(*) FILTER (WHERE uid IN (SELECT uid FROM h)) AS with_behavior,
       count(*) FILTER (WHERE uid IN (SELECT uid FROM a)) AS with_installed,
       count(*) FILTER (WHERE uid IN (SELECT uid FROM u)) AS with_usage,
       count(*) FILTER (WHERE uid IN (SELECT uid FROM te)) AS in_other_split
FROM tr
UNION ALL
SELECT 'test', count(*),
       count(*) FILTER (WHERE uid IN (SELECT uid FROM b)),
       count(*) FILTER (WHERE uid IN (SELECT uid FROM h)),
       count(*) FILTER (WHERE uid IN (SELECT uid FROM a)),
       count(*) FILTER (WHERE uid IN (SELECT uid FROM u)),
       count(*) FILTER (WHERE uid IN (SELECT uid FROM tr))
FROM te
