-- Category codes from 0 in code-point order, with distinct apps per category.
WITH pairs AS (
  SELECT DISTINCT appId, category FROM app_info
  WHERE appId IS NOT NULL AND category IS NOT NULL AND category <> ''
)
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code, apps
FROM (SELECT category, count(*) AS apps FROM pairs GROUP BY category) c
