-- Per phone model: users, memory, storage and labelled owners.
WITH @include(_catalog_pairs)
SELECT nullif(b.prodName, '') AS prodName, count(*) AS users,
       avg(b.ramCapacity) AS ram_mean, avg(b.romCapacity) AS rom_mean,
       count(l.uid) AS labelled, avg(l.age_group) AS age_mean
FROM basic1 b LEFT JOIN labels l ON b.uid = l.uid
GROUP BY nullif(b.prodName, '')
