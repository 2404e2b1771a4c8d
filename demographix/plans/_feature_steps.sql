-- Shared steps of the feature statements: one row per uid from each side
-- table, the cleaned device table, the usage profile and the dictionaries.
basic1 AS (
  SELECT * EXCLUDE (rn, fontSize) FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY
      gender ASC NULLS LAST, city ASC NULLS LAST, prodName ASC NULLS LAST,
      ramCapacity ASC NULLS LAST, ramLeftRation ASC NULLS LAST,
      romCapacity ASC NULLS LAST, romLeftRation ASC NULLS LAST,
      color ASC NULLS LAST, fontSize ASC NULLS LAST, ct ASC NULLS LAST,
      carrier ASC NULLS LAST, os ASC NULLS LAST) AS rn
    FROM user_basic_info WHERE uid IS NOT NULL) b
  WHERE rn = 1
), basic_clean AS (
  SELECT uid, gender,
         CASE WHEN city IS NULL OR city = '' THEN 'other' ELSE city END AS city,
         prodName,
         coalesce(ramCapacity, (SELECT avg(ramCapacity) FROM basic1)) AS ramCapacity,
         coalesce(ramLeftRation, (SELECT avg(ramLeftRation) FROM basic1)) AS ramLeftRation,
         coalesce(romCapacity, (SELECT avg(romCapacity) FROM basic1)) AS romCapacity,
         coalesce(romLeftRation, (SELECT avg(romLeftRation) FROM basic1)) AS romLeftRation,
         color,
         CASE WHEN ct IS NULL OR ct = '' THEN 'other' ELSE ct END AS ct,
         carrier, os
  FROM basic1
), behav AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY
      bootTimes ASC NULLS LAST, AFuncTimes ASC NULLS LAST, BFuncTimes ASC NULLS LAST,
      CFuncTimes ASC NULLS LAST, DFuncTimes ASC NULLS LAST, EFuncTimes ASC NULLS LAST,
      FFuncTimes ASC NULLS LAST, FFuncSum ASC NULLS LAST) AS rn
    FROM user_behavior_info WHERE uid IS NOT NULL) b
  WHERE rn = 1
), installed AS (
  SELECT uid, CASE WHEN appId IS NULL THEN 0
                   ELSE len(string_split(appId, '#')) END AS app_cnt
  FROM (SELECT uid, appId, row_number() OVER (PARTITION BY uid ORDER BY appId ASC NULLS LAST) AS rn
        FROM user_app_actived WHERE uid IS NOT NULL) a
  WHERE rn = 1
), profile AS (
@include(usage_profile)
), labels AS (
  SELECT uid, min(age_group) AS age_group FROM age_train WHERE uid IS NOT NULL GROUP BY uid
), test_users AS (
  SELECT DISTINCT uid FROM age_test WHERE uid IS NOT NULL
), train_texts AS (
  SELECT l.uid,
         CASE WHEN b.city IS NULL OR b.city = '' THEN 'nan' ELSE b.city END AS city,
         CASE WHEN b.prodName IS NULL OR b.prodName = '' THEN 'nan' ELSE b.prodName END AS prodName,
         CASE WHEN b.color IS NULL OR b.color = '' THEN 'nan' ELSE b.color END AS color,
         CASE WHEN b.carrier IS NULL OR b.carrier = '' THEN 'nan' ELSE b.carrier END AS carrier,
         CASE WHEN b.ct IS NULL OR b.ct = '' THEN 'nan' ELSE b.ct END AS ct
  FROM labels l LEFT JOIN basic_clean b ON l.uid = b.uid
), test_texts AS (
  SELECT t.uid,
         CASE WHEN b.city IS NULL OR b.city = '' THEN 'nan' ELSE b.city END AS city,
         CASE WHEN b.prodName IS NULL OR b.prodName = '' THEN 'nan' ELSE b.prodName END AS prodName,
         CASE WHEN b.color IS NULL OR b.color = '' THEN 'nan' ELSE b.color END AS color,
         CASE WHEN b.carrier IS NULL OR b.carrier = '' THEN 'nan' ELSE b.carrier END AS carrier,
         CASE WHEN b.ct IS NULL OR b.ct = '' THEN 'nan' ELSE b.ct END AS ct
  FROM test_users t LEFT JOIN basic_clean b ON t.uid = b.uid
), train_long AS (
  SELECT uid, 'city' AS column_name, city AS value FROM train_texts
  UNION ALL SELECT uid, 'prodName', prodName FROM train_texts
  UNION ALL SELECT uid, 'color', color FROM train_texts
  UNION ALL SELECT uid, 'carrier', carrier FROM train_texts
  UNION ALL SELECT uid, 'ct', ct FROM train_texts
), test_long AS (
  SELECT uid, 'city' AS column_name, city AS value FROM test_texts
  UNION ALL SELECT uid, 'prodName', prodName FROM test_texts
  UNION ALL SELECT uid, 'color', color FROM test_texts
  UNION ALL SELECT uid, 'carrier', carrier FROM test_texts
  UNION ALL SELECT uid, 'ct', ct FROM test_texts
), dict AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, value FROM train_long) d
), coded_long AS (
  SELECT t.uid, t.column_name, coalesce(d.code, 0) AS code
  FROM (SELECT * FROM train_long UNION ALL SELECT * FROM test_long) t
  LEFT JOIN dict d ON t.column_name = d.column_name AND t.value = d.value
), codes AS (
  SELECT uid,
         max(code) FILTER (WHERE column_name = 'city') AS city,
         max(code) FILTER (WHERE column_name = 'prodName') AS prodName,
         max(code) FILTER (WHERE column_name = 'color') AS color,
         max(code) FILTER (WHERE column_name = 'carrier') AS carrier,
         max(code) FILTER (WHERE column_name = 'ct') AS ct
  FROM (SELECT DISTINCT uid, column_name, code FROM coded_long) c
  GROUP BY uid
), features AS (
  SELECT u.uid,
         coalesce(b.gender, 0) AS gender, c.city, c.prodName,
         coalesce(b.ramCapacity, 0) AS ramCapacity, coalesce(b.ramLeftRation, 0) AS ramLeftRation,
         coalesce(b.romCapacity, 0) AS romCapacity, coalesce(b.romLeftRation, 0) AS romLeftRation,
         c.color, c.ct, c.carrier, coalesce(b.os, 0) AS os,
         coalesce(h.bootTimes, 0) AS bootTimes,
         coalesce(h.AFuncTimes, 0) AS AFuncTimes, coalesce(h.BFuncTimes, 0) AS BFuncTimes,
         coalesce(h.CFuncTimes, 0) AS CFuncTimes, coalesce(h.DFuncTimes, 0) AS DFuncTimes,
         coalesce(h.EFuncTimes, 0) AS EFuncTimes, coalesce(h.FFuncTimes, 0) AS FFuncTimes,
         coalesce(h.FFuncSum, 0) AS FFuncSum,
         coalesce(p.usage_cnt, 0) AS usage_cnt, coalesce(p.usage_appid_cnt, 0) AS usage_appid_cnt,
         coalesce(p.usage_date_cnt, 0) AS usage_date_cnt,
         coalesce(p.duration_mean, 0) AS duration_mean, coalesce(p.duration_max, 0) AS duration_max,
         coalesce(p.duration_std, 0) AS duration_std,
         coalesce(p.times_mean, 0) AS times_mean, coalesce(p.times_max, 0) AS times_max,
         coalesce(p.times_std, 0) AS times_std,
         coalesce(p.category_cnt, 0) AS category_cnt,
         coalesce(p.most_time_category, 0) AS most_time_category,
         coalesce(p.peak_times, 0) AS peak_times,
         coalesce(p.most_duration_category, 0) AS most_duration_category,
         coalesce(i.app_cnt, 0) AS app_cnt
  FROM (SELECT uid FROM labels UNION SELECT uid FROM test_users) u
  JOIN codes c ON u.uid = c.uid
  LEFT JOIN basic_clean b ON u.uid = b.uid
  LEFT JOIN behav h ON u.uid = h.uid
  LEFT JOIN profile p ON u.uid = p.uid
  LEFT JOIN installed i ON u.uid = i.uid
)
