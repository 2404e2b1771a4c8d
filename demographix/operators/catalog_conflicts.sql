-- Apps with two or more distinct real categories.
SELECT appId,
       list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL AND category <> ''))) AS categories,
       count(*) AS rows
FROM app_info WHERE appId IS NOT NULL
GROUP BY appId
HAVING count(DISTINCT category) FILTER (WHERE category IS NOT NULL AND category <> '') >= 2
