-- Distinct (appId, category) pairs with a real category.
pairs AS (
  SELECT DISTINCT appId, category FROM app_info
  WHERE appId IS NOT NULL AND category IS NOT NULL AND category <> ''
), labels AS (
  SELECT uid, min(age_group) AS age_group FROM age_train WHERE uid IS NOT NULL GROUP BY uid
), pieces AS (
  SELECT uid, appId FROM (
    SELECT uid, unnest(string_split(appId, '#')) AS appId
    FROM user_app_actived WHERE appId IS NOT NULL) p
  WHERE appId <> ''
), basic1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY
      gender ASC NULLS LAST, city ASC NULLS LAST, prodName ASC NULLS LAST,
      ramCapacity ASC NULLS LAST, ramLeftRation ASC NULLS LAST,
      romCapacity ASC NULLS LAST, romLeftRation ASC NULLS LAST,
      color ASC NULLS LAST, fontSize ASC NULLS LAST, ct ASC NULLS LAST,
      carrier ASC NULLS LAST, os ASC NULLS LAST) AS rn
    FROM user_basic_info WHERE uid IS NOT NULL) b
  WHERE rn = 1
), cities AS (
  SELECT uid, CASE WHEN city IS NULL OR city = '' THEN 'other' ELSE city END AS city FROM basic1
)
