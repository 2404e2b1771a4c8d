-- Profile texts of test users that no training user has.
WITH @include(_feature_steps)
SELECT t.column_name, t.value, count(DISTINCT t.uid) AS users
FROM test_long t
WHERE NOT EXISTS (SELECT 1 FROM train_long r
                  WHERE r.column_name = t.column_name AND r.value = t.value)
GROUP BY t.column_name, t.value
