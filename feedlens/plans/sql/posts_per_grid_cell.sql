SELECT CAST(floor(g.latitude) AS INTEGER) AS cell_lat, CAST(floor(g.longitude) AS INTEGER) AS cell_lon,
       count(*) AS posts
FROM clean_pin p JOIN geo_feed g ON p.ind = g.ind
WHERE g.latitude BETWEEN -90 AND 90 AND g.longitude BETWEEN -180 AND 180
GROUP BY 1, 2
