SELECT 'geo' AS entity, ind, timestamp AS text FROM geo_parsed
WHERE timestamp IS NOT NULL AND parsed_timestamp IS NULL
UNION ALL
SELECT 'user', ind, date_joined FROM user_parsed
WHERE date_joined IS NOT NULL AND parsed_date_joined IS NULL
