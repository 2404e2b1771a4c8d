-- Apps opened right after one another within a session.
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
), opened AS (
  SELECT DISTINCT uid, start_time, appId, n FROM numbered WHERE appId IS NOT NULL
), followed AS (
  SELECT uid, appId AS from_app, lead(appId) OVER (PARTITION BY uid, n ORDER BY start_time, appId) AS to_app FROM opened
), pairs AS (
  SELECT from_app, to_app, count(*) AS switches, count(DISTINCT uid) AS users
  FROM followed WHERE from_app <> to_app GROUP BY from_app, to_app
)
SELECT from_app, to_app, switches, users, switches / sum(switches) OVER (PARTITION BY from_app) AS share FROM pairs
