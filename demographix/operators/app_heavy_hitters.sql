-- Apps holding at least one percent of the records with an appId.
SELECT appId, count(*) AS records_est FROM user_app_usage WHERE appId IS NOT NULL
GROUP BY appId
HAVING count(*) >= 0.01 * (SELECT count(appId) FROM user_app_usage)
