-- Naive Bayes scores of age groups from installed apps, out of part for training users.
WITH labelled AS (
  SELECT uid, min(age_group) AS g FROM age_train GROUP BY uid HAVING min(age_group) IS NOT NULL
), users AS (
  SELECT uid, ((uid % 4) + 4) % 4 AS part FROM labelled
  UNION ALL SELECT DISTINCT uid, -1 FROM age_test WHERE uid NOT IN (SELECT uid FROM labelled)
), apps AS (
  SELECT DISTINCT uid, appId FROM (SELECT uid, unnest(string_split(appId, '#')) AS appId FROM user_app_actived) WHERE appId <> ''
), parts AS (
  SELECT DISTINCT part FROM users
), learners AS (
  SELECT p.part, l.uid, l.g FROM parts p JOIN labelled l ON ((l.uid % 4) + 4) % 4 <> p.part
), prior AS (
  SELECT part, g, count(*) / sum(count(*)) OVER (PARTITION BY part) AS p FROM learners GROUP BY part, g
), held AS (
  SELECT part, g, appId, count(*) AS h FROM learners JOIN apps USING (uid) GROUP BY part, g, appId
), sizes AS (
  SELECT part, g, sum(h) AS total FROM held GROUP BY part, g
), known AS (
  SELECT DISTINCT part, appId FROM held
), varieties AS (
  SELECT part, count(*) AS v FROM known GROUP BY part
), evidence AS (
  SELECT u.uid, gs.g, sum(ln((coalesce(h.h, 0) + 1) / (coalesce(s.total, 0) + v.v))) AS w
  FROM users u JOIN apps a ON a.uid = u.uid JOIN known k ON k.part = u.part AND k.appId = a.appId
  JOIN varieties v ON v.part = u.part CROSS JOIN (SELECT DISTINCT g FROM labelled) gs
  LEFT JOIN held h ON h.part = u.part AND h.g = gs.g AND h.appId = a.appId
  LEFT JOIN sizes s ON s.part = u.part AND s.g = gs.g
  GROUP BY u.uid, gs.g
), logs AS (
  SELECT u.uid, gs.g, CASE WHEN p.p IS NULL THEN NULL ELSE ln(p.p) + coalesce(e.w, 0) END AS s,
         u.part IN (SELECT part FROM learners) AS learned
  FROM users u CROSS JOIN (SELECT DISTINCT g FROM labelled) gs
  LEFT JOIN prior p ON p.part = u.part AND p.g = gs.g LEFT JOIN evidence e ON e.uid = u.uid AND e.g = gs.g
), odds AS (
  SELECT uid, g, CASE WHEN learned THEN coalesce(exp(s - max(s) OVER (PARTITION BY uid)), 0) END AS o FROM logs
)
SELECT uid, g AS age_group, o / sum(o) OVER (PARTITION BY uid) AS score FROM odds
