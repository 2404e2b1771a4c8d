-- The pruned catalog as it reads back from its headerless CSV export.
WITH @include(_pieces), universe AS (SELECT DISTINCT appId FROM pieces),
cat AS (
  SELECT DISTINCT appId, CASE WHEN category IS NULL OR category = '' THEN ' ' ELSE category END AS category
  FROM app_info WHERE appId IS NOT NULL
)
SELECT DISTINCT u.appId, coalesce(c.category, ' ') AS category
FROM universe u LEFT JOIN cat c ON u.appId = c.appId
