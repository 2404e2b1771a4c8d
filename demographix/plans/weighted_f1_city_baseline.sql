-- Error and weighted F1 of predicting the city's most common age group.
WITH @include(_catalog_pairs), lc AS (
  SELECT l.uid, l.age_group, coalesce(c.city, 'nan') AS city
  FROM labels l LEFT JOIN cities c ON l.uid = c.uid WHERE l.age_group IS NOT NULL
), modes AS (
  SELECT city, age_group AS prediction FROM (
    SELECT city, age_group, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, age_group) AS rn
    FROM lc GROUP BY city, age_group) m WHERE rn = 1
), scored AS (
  SELECT lc.age_group, m.prediction FROM lc JOIN modes m ON lc.city = m.city
), per AS (
  SELECT g, sum(t) AS t, sum(p) AS p, sum(tp) AS tp FROM (
    SELECT age_group AS g, 1 AS t, 0 AS p, CASE WHEN age_group = prediction THEN 1 ELSE 0 END AS tp FROM scored
    UNION ALL SELECT prediction, 0, 1, 0 FROM scored) x GROUP BY g
)
SELECT CAST(sum(t) AS BIGINT) AS users, 1 - sum(tp) / sum(t) AS multiclass_error,
       sum(2.0 * tp / (t + p) * t) / sum(t) AS weighted_f1
FROM per
