-- Training users per city and age group, with the share within the city.
WITH @include(_catalog_pairs), lc AS (
  SELECT l.uid, l.age_group, coalesce(c.city, 'nan') AS city
  FROM labels l LEFT JOIN cities c ON l.uid = c.uid
), counts AS (
  SELECT city, age_group, count(*) AS users FROM lc GROUP BY city, age_group
)
SELECT city, age_group, users, users / sum(users) OVER (PARTITION BY city) AS share FROM counts
