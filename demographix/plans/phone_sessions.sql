-- Launches joined into sessions where less than 30 minutes lie between them.
WITH timed AS (
  SELECT uid, appId, start_time, epoch(start_time) AS s,
         epoch(start_time) + CASE WHEN duration > 0 AND NOT isnan(duration) THEN duration ELSE 0 END AS e
  FROM user_app_launch WHERE start_time IS NOT NULL
), marked AS (
  SELECT *, max(e) OVER (PARTITION BY uid ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM timed
), numbered AS (
  SELECT *, sum(CASE WHEN latest IS NULL OR s - latest >= 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY uid ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n
  FROM marked
)
SELECT uid, min(start_time) AS session_start, max(e) - min(s) AS length_sec, count(*) AS launches,
       count(DISTINCT appId) AS apps
FROM numbered GROUP BY uid, n
