-- Every installed app with its installing users.
WITH @include(_pieces)
SELECT appId, count(DISTINCT uid) AS users FROM pieces GROUP BY appId
