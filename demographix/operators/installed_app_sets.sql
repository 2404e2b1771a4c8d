-- Each user's distinct non-empty installed apps, sorted.
WITH p AS (
  SELECT uid, unnest(CASE WHEN appId IS NULL THEN [NULL] ELSE string_split(appId, '#') END) AS piece
  FROM user_app_actived
)
SELECT uid, coalesce(list_sort(list_distinct(list(piece) FILTER (WHERE piece IS NOT NULL AND piece <> ''))), []::VARCHAR[]) AS apps
FROM p GROUP BY uid
