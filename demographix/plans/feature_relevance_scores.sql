-- Variance of each feature and its analysis-of-variance F between age groups.
WITH @include(_feature_rows), labelled AS (
  SELECT r.*, l.age_group FROM feature_rows r JOIN labels l ON r.uid = l.uid WHERE l.age_group IS NOT NULL
), centered AS (
  SELECT *, avg(value) OVER (PARTITION BY position) AS center,
         avg(value) OVER (PARTITION BY position, age_group) AS group_center
  FROM labelled
), sums AS (
  SELECT feature, position, count(*) AS n, count(DISTINCT age_group) AS g, avg((value - center) ** 2) AS variance,
         sum((group_center - center) ** 2) AS b, sum((value - group_center) ** 2) AS w
  FROM centered GROUP BY feature, position
)
SELECT feature, position, variance,
       CASE WHEN g >= 2 AND n > g AND w > 0 THEN (b / (g - 1)) / (w / (n - g)) END AS f_value
FROM sums
