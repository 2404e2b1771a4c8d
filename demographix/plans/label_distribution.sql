-- Users and share per age group.
WITH l AS (SELECT uid, min(age_group) AS age_group FROM age_train GROUP BY uid HAVING min(age_group) IS NOT NULL)
SELECT age_group, count(*) AS users, count(*) / (SELECT count(*) FROM l) AS share
FROM l GROUP BY age_group
