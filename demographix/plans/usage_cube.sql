-- Usage of labelled users for every subset of age group, category and day.
WITH labelled AS (
  SELECT uid, min(age_group) AS age_group FROM age_train GROUP BY uid HAVING min(age_group) IS NOT NULL
), pairs AS (
  SELECT DISTINCT appId, category FROM app_info
  WHERE appId IS NOT NULL AND category IS NOT NULL AND category <> ''
), used AS (
  SELECT u.uid, l.age_group, u.appId, CASE WHEN NOT isnan(u.duration) THEN u.duration END AS duration,
         CASE WHEN regexp_full_match(use_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN try_strptime(replace(use_date, '/', '-'), '%Y-%m-%d')::DATE END AS day
  FROM user_app_usage u JOIN labelled l ON u.uid = l.uid
)
SELECT grouping(age_group) = 0 AS by_age, true AS by_category, grouping(day) = 0 AS by_day, age_group, category, day,
       count(DISTINCT uid) AS users, count(*) AS records, sum(duration) AS duration_sum
FROM used LEFT JOIN pairs ON used.appId = pairs.appId
GROUP BY GROUPING SETS ((age_group, category, day), (age_group, category), (category, day), (category))
UNION ALL
SELECT grouping(age_group) = 0, false, grouping(day) = 0, age_group, NULL, day, count(DISTINCT uid), count(*), sum(duration)
FROM used GROUP BY GROUPING SETS ((age_group, day), (age_group), (day), ())
