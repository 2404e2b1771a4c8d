-- Ordered pairs of apps that at least one percent of users hold together.
WITH held AS (
  SELECT DISTINCT uid, app FROM (SELECT uid, unnest(string_split(appId, '#')) AS app FROM user_app_actived)
  WHERE app <> ''
), total AS (
  SELECT count(DISTINCT uid) AS n FROM held
), reach AS (
  SELECT app, count(*) AS users FROM held GROUP BY app
), pairs AS (
  SELECT a.app AS if_app, b.app AS then_app, count(*) AS users
  FROM held a JOIN held b ON a.uid = b.uid AND a.app <> b.app GROUP BY a.app, b.app
)
SELECT p.if_app, p.then_app, p.users, p.users / n AS support, p.users / i.users AS confidence,
       (p.users / i.users) / (t.users / n) AS lift
FROM pairs p JOIN reach i ON p.if_app = i.app JOIN reach t ON p.then_app = t.app, total
WHERE 100 * p.users >= n
