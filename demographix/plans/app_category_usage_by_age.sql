-- Usage per age group and app category among training users.
WITH @include(_catalog_pairs)
SELECT l.age_group, p.category, count(*) AS records, count(DISTINCT u.uid) AS users,
       sum(u.duration) AS duration_sum, CAST(sum(u.times) AS BIGINT) AS times_sum
FROM user_app_usage u JOIN labels l ON u.uid = l.uid
LEFT JOIN pairs p ON u.appId = p.appId
GROUP BY l.age_group, p.category
