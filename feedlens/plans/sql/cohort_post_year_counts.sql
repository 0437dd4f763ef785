SELECT CAST(year(u.date_joined) AS INTEGER) AS join_year, CAST(year(g.timestamp) AS INTEGER) AS post_year,
       count(*) AS posts
FROM clean_pin p JOIN clean_user u ON p.ind = u.ind JOIN clean_geo g ON p.ind = g.ind
WHERE u.date_joined IS NOT NULL AND g.timestamp IS NOT NULL
GROUP BY 1, 2
