-- City and connection type of every device row, 'other' when missing.
SELECT uid,
       CASE WHEN city IS NULL OR city = '' THEN 'other' ELSE city END AS city,
       CASE WHEN ct IS NULL OR ct = '' THEN 'other' ELSE ct END AS ct
FROM user_basic_info
