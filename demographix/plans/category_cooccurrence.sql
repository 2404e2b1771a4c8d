-- Users holding installed apps of both categories of a pair.
WITH @include(_catalog_pairs), uc AS (
  SELECT DISTINCT x.uid, p.category FROM pieces x JOIN pairs p ON x.appId = p.appId
)
SELECT a.category AS category_a, b.category AS category_b, count(DISTINCT a.uid) AS users
FROM uc a JOIN uc b ON a.uid = b.uid AND a.category < b.category
GROUP BY a.category, b.category
