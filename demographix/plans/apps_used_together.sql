-- Pairs of apps whose use overlaps on one phone, from the covered times of each app.
WITH timed AS (
  SELECT uid, appId, epoch(start_time) AS s, epoch(start_time) + duration AS e
  FROM user_app_launch WHERE start_time IS NOT NULL AND appId IS NOT NULL AND duration > 0 AND NOT isnan(duration)
), cut AS (
  SELECT uid, appId, e, greatest(s, coalesce(max(e) OVER (PARTITION BY uid, appId ORDER BY s, e
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s)) AS s
  FROM timed
), used AS (
  SELECT * FROM cut WHERE e > s
)
SELECT a.appId AS app_a, b.appId AS app_b, count(DISTINCT a.uid) AS users,
       sum(least(a.e, b.e) - greatest(a.s, b.s)) AS seconds
FROM used a JOIN used b ON a.uid = b.uid AND a.appId < b.appId AND least(a.e, b.e) > greatest(a.s, b.s)
GROUP BY a.appId, b.appId
