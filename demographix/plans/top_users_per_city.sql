-- The three users with most seconds of use in each city.
WITH @include(_catalog_pairs), totals AS (
  SELECT uid, sum(duration) AS duration_sum FROM user_app_usage GROUP BY uid
  HAVING sum(duration) IS NOT NULL
), ranked AS (
  SELECT c.city, t.uid, t.duration_sum,
         row_number() OVER (PARTITION BY c.city ORDER BY t.duration_sum DESC, t.uid) AS rank
  FROM totals t JOIN cities c ON t.uid = c.uid
)
SELECT city, CAST(rank AS INTEGER) AS rank, uid, duration_sum FROM ranked WHERE rank <= 3
