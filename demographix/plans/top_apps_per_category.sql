-- The ten apps with most distinct users in each category.
WITH @include(_catalog_pairs), reach AS (
  SELECT appId, count(DISTINCT uid) AS users FROM user_app_usage
  WHERE appId IS NOT NULL GROUP BY appId
), ranked AS (
  SELECT p.category, r.appId, r.users,
         row_number() OVER (PARTITION BY p.category ORDER BY r.users DESC, r.appId) AS rank
  FROM reach r JOIN pairs p ON r.appId = p.appId
)
SELECT category, CAST(rank AS INTEGER) AS rank, appId, users FROM ranked WHERE rank <= 10
