-- Coded profile columns of the test users mapped back to texts (0 gives null).
WITH @include(_feature_steps), test_codes AS (
  SELECT f.uid, f.city, f.prodName, f.color, f.carrier, f.ct
  FROM test_users t JOIN features f ON t.uid = f.uid
)
SELECT c.uid,
       (SELECT value FROM dict WHERE column_name = 'city' AND code = c.city) AS city,
       (SELECT value FROM dict WHERE column_name = 'prodName' AND code = c.prodName) AS prodName,
       (SELECT value FROM dict WHERE column_name = 'color' AND code = c.color) AS color,
       (SELECT value FROM dict WHERE column_name = 'carrier' AND code = c.carrier) AS carrier,
       (SELECT value FROM dict WHERE column_name = 'ct' AND code = c.ct) AS ct
FROM test_codes c
