-- Category use per age group, its share of the group, and its lift.
WITH @include(_catalog_pairs), lab AS (SELECT * FROM labels WHERE age_group IS NOT NULL),
used AS (
  SELECT DISTINCT u.uid, p.category FROM user_app_usage u JOIN pairs p ON u.appId = p.appId
), counts AS (
  SELECT x.category, l.age_group, count(*) AS users
  FROM used x JOIN lab l ON x.uid = l.uid GROUP BY x.category, l.age_group
), sizes AS (SELECT age_group, count(*) AS n FROM lab GROUP BY age_group)
SELECT c.category, c.age_group, c.users, c.users / s.n AS share,
       (c.users / s.n) / (sum(c.users) OVER (PARTITION BY c.category) / (SELECT count(*) FROM lab)) AS lift
FROM counts c JOIN sizes s ON c.age_group = s.age_group
