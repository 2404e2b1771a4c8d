-- Per category: installing users, installed apps and share of listed users.
WITH @include(_catalog_pairs), uc AS (
  SELECT x.uid, x.appId, p.category FROM pieces x JOIN pairs p ON x.appId = p.appId
)
SELECT category, count(DISTINCT uid) AS users, count(DISTINCT appId) AS apps,
       count(DISTINCT uid) / (SELECT count(DISTINCT uid) FROM pieces) AS share
FROM uc GROUP BY category
