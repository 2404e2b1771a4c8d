-- Means of each feature on both sides and the largest gap between their distributions.
WITH @include(_feature_rows), sides AS (
  SELECT r.*, 1 AS train FROM feature_rows r JOIN labels l ON r.uid = l.uid
  UNION ALL
  SELECT r.*, 0 FROM feature_rows r JOIN test_users t ON r.uid = t.uid
), totals AS (
  SELECT feature, position, sum(train) AS a, sum(1 - train) AS b,
         avg(value) FILTER (WHERE train = 1) AS train_mean, avg(value) FILTER (WHERE train = 0) AS test_mean
  FROM sides GROUP BY feature, position
), running AS (
  SELECT position, sum(sum(train)) OVER w AS a, sum(sum(1 - train)) OVER w AS b
  FROM sides GROUP BY position, round(value, 6)
  WINDOW w AS (PARTITION BY position ORDER BY round(value, 6))
)
SELECT t.feature, t.position, t.train_mean, t.test_mean, max(abs(r.a / t.a - r.b / t.b)) AS ks
FROM totals t JOIN running r ON t.position = r.position
GROUP BY t.feature, t.position, t.train_mean, t.test_mean
