-- Per user and category: records, seconds and share of categorised seconds.
WITH @include(_catalog_pairs), per_cat AS (
  SELECT u.uid, p.category, count(*) AS records, sum(u.duration) AS duration_sum
  FROM user_app_usage u JOIN pairs p ON u.appId = p.appId
  GROUP BY u.uid, p.category
)
SELECT uid, category, records, duration_sum,
       CASE WHEN sum(duration_sum) OVER (PARTITION BY uid) IS NULL
              OR sum(duration_sum) OVER (PARTITION BY uid) = 0 THEN NULL
            ELSE duration_sum / sum(duration_sum) OVER (PARTITION BY uid) END AS share
FROM per_cat
