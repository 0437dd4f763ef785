SELECT CAST(hour(g.timestamp) AS INTEGER) AS hour, count(*) AS posts
FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind
WHERE g.timestamp IS NOT NULL GROUP BY 1
