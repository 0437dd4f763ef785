SELECT g.country, count(DISTINCT p.poster_name) AS posters
FROM clean_pin p LEFT JOIN clean_geo g ON p.ind = g.ind GROUP BY 1
