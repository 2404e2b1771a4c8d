-- Training users per age group and device memory sizes, with their share.
WITH @include(_catalog_pairs), counts AS (
  SELECT l.age_group, b.ramCapacity, b.romCapacity, count(*) AS users
  FROM labels l LEFT JOIN basic1 b ON l.uid = b.uid
  GROUP BY l.age_group, b.ramCapacity, b.romCapacity
)
SELECT age_group, ramCapacity, romCapacity, users,
       users / sum(users) OVER (PARTITION BY age_group) AS share
FROM counts
